"""Strict parsing of string values in a change log.

Spark's built-in casts trim whitespace, accept exponents and complete partial dates, which would turn
malformed input into plausible values. These parsers return null unless the format matches exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backsight.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Money and date formats used in the change log. Year 0000 is not a valid calendar year.
MONEY_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_money(text: ColumnOrName) -> Column:
    """Parse a plain number with up to two decimal places as money. Return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date. Return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
