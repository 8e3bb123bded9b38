"""Report scope filters. Eligibility is evaluated per snapshot row, so it can change over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import alias_columns
from rollbook.settings import Scope


def _build_label(description_expr: str) -> Column:
    """Build ``<id>-<description>``. Null parts are treated as empty, so the label is never null."""
    return F.expr(f"concat_ws('', string(commercial_type_id), '-', {description_expr})")


def with_commercial_label(
    df: DataFrame, commercial_type: DataFrame, scope: Scope
) -> DataFrame:
    """Add ``commercial_type_label`` and a ``label_excluded`` flag for out-of-scope labels.

    Descriptions can be long, so they are searched once per type instead of once per row.
    """
    label = _build_label("description")
    fallback_label = _build_label("''")
    type_labels = commercial_type.select(
        "commercial_type_id",
        *alias_columns(
            commercial_type_label=label,
            label_excluded=label.contains(scope.excluded_label),
        ),
    )
    return df.join(type_labels, "commercial_type_id", "left").withColumns(
        {
            "commercial_type_label": F.coalesce(
                "commercial_type_label", fallback_label
            ),
            "label_excluded": F.coalesce(
                "label_excluded", fallback_label.contains(scope.excluded_label)
            ),
        }
    )


def is_covered_deal_type(scope: Scope) -> Column:
    """Return whether a snapshot row's deal type is in scope; never null."""
    codes = ", ".join(map(str, scope.deal_types))
    return F.expr(f"deal_type_id IS NOT NULL AND deal_type_id IN ({codes})")


def is_covered_office(scope: Scope) -> Column:
    """Return whether a snapshot row's office is set and not excluded; never null."""
    exclusions = "".join(
        f" AND office_id != {office}" for office in scope.excluded_offices
    )
    return F.expr(f"office_id IS NOT NULL{exclusions}")


def is_eligible(scope: Scope) -> Column:
    """Return whether a row from :func:`with_commercial_label` passes all three scope filters."""
    return (
        is_covered_deal_type(scope)
        & is_covered_office(scope)
        & F.expr("NOT label_excluded")
    )


def filter_eligible_rows(
    df: DataFrame, commercial_type: DataFrame, scope: Scope
) -> DataFrame:
    """Return the in-scope snapshot rows with their ``commercial_type_label``."""
    return with_commercial_label(df, commercial_type, scope).where(is_eligible(scope))
