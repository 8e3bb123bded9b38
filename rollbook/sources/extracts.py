"""Conform extracts from the bank's source systems to the declared column names and types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rollbook.functions.columns import quoted
from rollbook.sources.schemas import SCHEMAS

# Map canonical column names to core banking and data mart names. Matching is case-insensitive.
_CORE_LOAN_DAY_COLUMNS = {
    "deal_id": "dealid",
    "branch_id": "siteid",
    "as_of": "arcdate",
}
SOURCE_COLUMN_NAMES = {
    "loan_snapshot": {
        **_CORE_LOAN_DAY_COLUMNS,
        "dpd": "overdue_days_max",
        "deal_type_id": "dealtypeid",
        "office_id": "toboid",
        "office_name": "tobo_sname",
        "customer_id": "contragentid",
        "customer_name": "contragentname",
        "contract_no": "dealno",
        "currency_id": "currencyid",
        "commercial_type_id": "commercialloantypeid",
        "principal_account": "principalaccountno",
        "rollover_account": "rolloveraccountno",
        "revised_rollover_account": "revisedrolloveraccno",
        "principal": "principalamount",
        "principal_eq": "principalamounteq",
        "overdue": "overdueamount",
        "overdue_eq": "overdueamounteq",
        "claim_principal": "claimprincipalamount",
        "claim_principal_eq": "claimprincipalamounteq",
        "claim_overdue": "claimoverdueamount",
        "claim_overdue_eq": "claimoverdueamounteq",
        "revised_principal": "revisedprincipalamount",
        "revised_principal_eq": "revisedprincipalamounteq",
        "revised_rollover": "revisedrolloveramount",
        "revised_rollover_eq": "revisedrolloveramounteq",
        "rollover": "rolloveramount",
        "rollover_eq": "rolloveramounteq",
    },
    "legacy_snapshot": {
        **_CORE_LOAN_DAY_COLUMNS,
        "revised_rollover_eq": "revisedrolloveramounteq",
        "rollover_eq": "rolloveramounteq",
        "overdue_eq": "overdueamounteq",
        "claim_principal_eq": "claimprincipalamounteq",
        "claim_overdue_eq": "claimoverdueamounteq",
        "rest_eq": "restamounteq",
        "hopeless_eq": "hopelessamounteq",
        "hopeless_overdue_eq": "hopelessoverdueamounteq",
    },
    "overdue_fact": {
        "deal_id": "Код сделки Кредита",
        "branch_id": "МФО",
        "as_of": "Дата отчета",
        "dpd": "Макс.дни просрочки",
    },
    "fx_rate": {"as_of": "arcdate", "currency_id": "currencyid"},
    "commercial_type": {"commercial_type_id": "id"},
    "loan_request_dim": {"deal_id": "dealid", "loan_type_name": "loantypename"},
    "counterparty": {
        "customer_id": "id",
        "branch_id": "siteid",
        "customer_type_id": "contragenttypeid",
    },
    "loan_request": {"deal_id": "dealid", "loan_type_code": "loantype"},
    "loan_type": {"loan_type_code": "loantypecode", "loan_type_name": "loantypename"},
}

# RFC 4180 quoting preserves commas, quotes and line breaks in names. An explicit null marker
# distinguishes nulls from empty strings; an unquoted empty field is also read as null.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Text formats are read as strings and cast afterwards: schema inference would lose precision in
# amounts and drop leading zeros from codes.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS},
    "json": {
        "primitivesAsString": True,
        "ignoreNullFields": False,
        **_TIMESTAMP_OPTIONS,
    },
}


class MissingColumns(ValueError):
    """Raised when a source table is missing columns required by its declared schema."""


def conform_to_schema(
    raw_df: DataFrame, table: str, *, stamped: bool = True
) -> DataFrame:
    """Select and cast the declared columns of ``table``, resolved by canonical or source name.

    ``loaded_at`` is added at ingestion and does not exist in the source systems, so it is optional
    when the input uses source column names or ``stamped`` is false. Any other missing column
    raises :class:`MissingColumns`.
    """
    input_columns = {name.casefold(): name for name in raw_df.columns}
    aliases = SOURCE_COLUMN_NAMES.get(table, {})
    column_map = {
        name: input_columns.get(name)
        or input_columns.get(aliases.get(name, name).casefold())
        for name in SCHEMAS[table].names
    }
    uses_source_names = any(
        raw_name and raw_name.casefold() != name
        for name, raw_name in column_map.items()
    )
    optional = {"loaded_at"} if uses_source_names or not stamped else set()
    missing = [
        name
        for name, raw_name in column_map.items()
        if not raw_name and name not in optional
    ]
    if missing:
        raise MissingColumns(f"{table} lacks the columns {', '.join(missing)}")

    columns = []
    for field in SCHEMAS[table]:
        value = (
            F.col(quoted(column_map[field.name]))
            if column_map[field.name]
            else F.lit(None)
        )
        columns.append(value.cast(field.dataType).alias(field.name))
    return raw_df.select(columns)


def _may_contain_text(raw_df: DataFrame, table: str) -> bool:
    """Return whether any input column is declared as a string or is not in the schema."""
    aliases = SOURCE_COLUMN_NAMES.get(table, {})
    non_string_columns = [
        field.name for field in SCHEMAS[table] if field.dataType != StringType()
    ]
    known_names = {
        *non_string_columns,
        *(aliases.get(name, name).casefold() for name in non_string_columns),
    }
    return any(name.casefold() not in known_names for name in raw_df.columns)


def read_extract(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read an extract file or directory and conform it to the declared schema of ``table``.

    Strings can contain line breaks, so a CSV file with string columns is read by a single task;
    supply such tables as multiple files for parallelism. Other CSV files remain splittable.
    """
    reader = spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])
    raw_df = reader.load(path)
    if file_format == "csv" and not _may_contain_text(raw_df, table):
        raw_df = reader.load(path, multiLine=False)
    return conform_to_schema(raw_df, table)


def write_extract(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new directory with the format options used by :func:`read_extract`."""
    df.write.format(file_format).options(**FORMAT_OPTIONS[file_format]).save(path)
