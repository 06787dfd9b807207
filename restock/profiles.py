"""The two order-schema profiles.

``core`` is the live schema: a user id plus three features, with the gap
column named ``days_since_prior``.  ``extended`` has six features and no user
id, with the gap column named ``days_since_prior_order``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    required: tuple[str, ...]          # columns a drop file must carry
    null_checked: tuple[str, ...]      # required columns checked for nulls
    domains: tuple[tuple[str, float, float], ...]   # feature, inclusive low, high
    features: tuple[str, ...]          # model inputs, in order
    label: str = "reordered"

    @property
    def feature_domains(self) -> dict[str, tuple[float, float]]:
        return {c: (lo, hi) for c, lo, hi in self.domains}


CORE = Profile(
    name="core",
    required=("user_id", "order_dow", "order_hour_of_day", "days_since_prior"),
    null_checked=("user_id", "order_dow", "order_hour_of_day", "days_since_prior"),
    domains=(("order_dow", 0, 6), ("order_hour_of_day", 0, 23), ("days_since_prior", 0, 30)),
    features=("order_dow", "order_hour_of_day", "days_since_prior"),
)

EXTENDED = Profile(
    name="extended",
    required=("order_dow", "order_hour_of_day", "days_since_prior_order",
              "add_to_cart_order", "department_id", "aisle_id"),
    null_checked=("order_dow", "order_hour_of_day", "days_since_prior_order",
                  "add_to_cart_order", "department_id", "aisle_id"),
    domains=(("order_dow", 0, 6), ("order_hour_of_day", 0, 23), ("days_since_prior_order", 0, 30),
             ("add_to_cart_order", 1, 100), ("department_id", 1, 21), ("aisle_id", 1, 134)),
    features=("order_dow", "order_hour_of_day", "days_since_prior_order",
              "add_to_cart_order", "department_id", "aisle_id"),
)

PROFILES = {"core": CORE, "extended": EXTENDED}


def get_profile(name: str) -> Profile:
    try:
        return PROFILES[name]
    except KeyError:
        raise ValueError(f"unknown profile {name!r}; expected one of {sorted(PROFILES)}") from None
