"""Column expressions for the customer attributes used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import WALK_IN_CUSTOMER

# (label, exclusive upper bound) for each age band. All remaining ages fall into OLDEST_BAND.
AGE_BANDS = (("18-24", 25), ("25-34", 35), ("35-44", 45), ("45-54", 55))
OLDEST_BAND = "55+"

AGE_GROUP_EXPRESSION = (
    "CASE "
    + " ".join(f"WHEN age < {bound} THEN '{band}'" for band, bound in AGE_BANDS)
    + f" ELSE '{OLDEST_BAND}' END"
)


def age_group() -> Column:
    """Bucket ``age`` into bands. Ages under 18 fall into the youngest band and null ages into the oldest."""
    return F.expr(AGE_GROUP_EXPRESSION)


def is_identified_customer(customer_id: Column) -> Column:
    """Return true if the ID identifies a single customer, i.e. is neither empty nor the shared walk-in account."""
    return ~customer_id.isin("", WALK_IN_CUSTOMER)
