"""Clean the raw tables by normalising text and deduplicating rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif, pandas_udf, regexp_replace, trim

from twinledger.operators.warehouse import LINE_KEYS, VERSION_ORDER, newest

# Ordering columns for deduplicating register rows per account and holder. A row with a close date takes precedence.
_ACCOUNT_VERSION_ORDER = (
    "close_date",
    "open_date",
    "first_disbursement_date",
    "maturity_date",
    "product_code",
)


def normalise_text(column: str) -> Column:
    """Normalise text to Unicode NFC, collapse and trim whitespace, and convert empty strings to null."""
    normalised = pandas_udf(
        lambda series: series.astype("string").str.normalize("NFC"), "string"
    )(column)
    return nullif(trim(regexp_replace(normalised, r"\p{IsWhite_Space}+", " ")), lit(""))


def clean_customers(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {name: normalise_text(name) for name in ("customer_name", "status")}
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate a single book's accounts, keeping one intact row per account and holder."""
    return _deduplicate(accounts, ("account_no", "customer_id"), _ACCOUNT_VERSION_ORDER)


def clean_balances(balances: DataFrame) -> DataFrame:
    """Deduplicate a single book's balances, keeping the latest version of each line per date."""
    return _deduplicate(balances, LINE_KEYS, VERSION_ORDER)


def _deduplicate(df: DataFrame, *keys_and_order: tuple[str, ...]) -> DataFrame:
    keys, order_by = (
        [name for name in names if name in df.columns] for names in keys_and_order
    )
    return newest(df, keys, order_by).select(*df.columns)
