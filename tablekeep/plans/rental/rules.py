"""Key and check constraints for the tables that join a payment to its film and store. Stored rows may violate them."""

from tablekeep.plans.rental.views import AUDIENCE_AGES
from tablekeep.specs import Check, ForeignKey, OnDelete, TableSpec

KNOWN_RATING = Check.one_of("rating_unknown", "rating", AUDIENCE_AGES)
RETURN_AFTER_START = Check("returned_before_start", "return_date >= rental_date")

INVENTORY_FILM_FK = ForeignKey("film_id", "film", "film_id", OnDelete.RESTRICT)
PAYMENT_RENTAL_FK = ForeignKey("rental_id", "rental", "rental_id", OnDelete.CASCADE)

RENTAL_TABLES = (
    TableSpec(
        "film",
        primary_key=("film_id",),
        checks=(KNOWN_RATING, Check("period_not_positive", "rental_duration > 0")),
    ),
    TableSpec("store", primary_key=("store_id",)),
    TableSpec(
        "inventory",
        primary_key=("inventory_id",),
        foreign_keys=(
            INVENTORY_FILM_FK,
            ForeignKey("store_id", "store", "store_id", OnDelete.CASCADE),
        ),
    ),
    TableSpec(
        "rental",
        primary_key=("rental_id",),
        foreign_keys=(
            ForeignKey("inventory_id", "inventory", "inventory_id", OnDelete.CASCADE),
        ),
        checks=(RETURN_AFTER_START,),
    ),
    TableSpec(
        "payment", primary_key=("payment_id",), foreign_keys=(PAYMENT_RENTAL_FK,)
    ),
)
