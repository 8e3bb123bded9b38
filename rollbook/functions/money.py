"""Outstanding principal, currency conversion and ratios, using exact decimal arithmetic.

Source tables store amounts in minor units. Balances are in major units with six decimal places and
are rounded at most once, half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BALANCE_TYPE = "decimal(26,6)"
TOTAL_TYPE = "decimal(38,6)"

# Principal components that are always included, at face value and absolute value respectively.
_FACE_VALUE_COMPONENTS = ("overdue", "claim_principal", "claim_overdue")
_SIGNED_COMPONENTS = ("revised_principal", "revised_rollover")


def _distinct_account_amount_sql(amount: str, account: str, other_account: str) -> str:
    """Build SQL that includes an amount only if its account is set and distinct, to avoid double counting."""
    return f"if({account} != '' AND NOT {account} <=> {other_account}, {amount}, 0)"


def _principal_sql(template: str) -> str:
    """Build SQL that sums the principal components, substituting each for ``{part}`` in ``template``."""
    not_yet_due = f"coalesce({template.format(part='principal')}, 0)"
    rollover = template.format(part="rollover")
    components = [
        *(template.format(part=component) for component in _FACE_VALUE_COMPONENTS),
        *(
            f"abs({template.format(part=component)})"
            for component in _SIGNED_COMPONENTS
        ),
        _distinct_account_amount_sql(
            not_yet_due, "principal_account", "rollover_account"
        ),
        _distinct_account_amount_sql(
            rollover, "rollover_account", "revised_rollover_account"
        ),
    ]
    return f"({' + '.join(components)})"


_NOMINAL_SQL = _principal_sql("{part}")
_BOOKED_SQL = _principal_sql("{part}_eq")


def to_major_units(minor_amount: str) -> Column:
    """Convert an amount in minor units to a balance in major units."""
    return F.expr(f"cast({minor_amount} * 0.01 AS {BALANCE_TYPE})")


def nominal_minor() -> Column:
    """Return snapshot principal in minor units of the loan currency, for :func:`to_local_currency`."""
    return F.expr(_NOMINAL_SQL)


def nominal_or_booked_minor(use_nominal: str) -> Column:
    """Return snapshot principal in minor units: nominal where ``use_nominal`` is true, else booked.

    Branching per component needs only one sum expression, which halves Spark's generated code.
    """
    return F.expr(_principal_sql(f"if({use_nominal}, {{part}}, {{part}}_eq)"))


def nominal_balance() -> Column:
    """Return snapshot principal in the loan currency.

    Null not-yet-due principal counts as zero; a null in any other included component gives null.
    """
    return to_major_units(_NOMINAL_SQL)


def booked_balance() -> Column:
    """Return snapshot principal in local currency, as booked in the ledger."""
    return to_major_units(_BOOKED_SQL)


def legacy_principal() -> Column:
    """Return the principal of a legacy system row in local currency.

    The legacy system flags restructured loans with a negative revised rollover; their principal is
    the sum of its components. Other loans use the total outstanding less unrecoverable amounts.
    """
    components = ("rollover", *_FACE_VALUE_COMPONENTS)
    restructured = " + ".join(
        ["abs(revised_rollover_eq)", *(f"{component}_eq" for component in components)]
    )
    recoverable = "rest_eq - (hopeless_eq + hopeless_overdue_eq)"
    return to_major_units(f"if(revised_rollover_eq < 0, {restructured}, {recoverable})")


def to_local_currency(minor_amount: str) -> Column:
    """Convert an amount to local currency at the row's ``rate`` per ``base`` units; null if base is 0.

    Multiplying integer minor units by a rate is exact, so only the division rounds. Most loans are
    quoted at par and skip the division entirely.
    """
    converted = F.expr(
        f"cast(try_divide({minor_amount} * rate, base * 100L) AS {BALANCE_TYPE})"
    )
    return F.when(
        F.expr("rate = 1 AND base = 1"), to_major_units(minor_amount)
    ).otherwise(converted)


def sum_money(amount: str) -> Column:
    """Sum a monetary expression, returning null if there are no non-null values."""
    return F.expr(f"cast(sum({amount}) AS {TOTAL_TYPE})")


def sum_money_or_zero(amount: str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum a monetary expression, returning zero if there are no non-null values."""
    return F.expr(f"cast(coalesce(sum({amount}), 0) AS {data_type})")


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two totals as a percentage, rounded once to two decimal places.

    Spark rounds a quotient of high-precision decimals to six places. Scaling the denominator by 100
    aligns that rounding with the last retained digit, which avoids double rounding.
    """
    ratio = f"try_divide(cast({numerator} AS {TOTAL_TYPE}), cast({denominator} AS {TOTAL_TYPE}) * 100)"
    return F.expr(f"cast(round({ratio}, 6) * 10000 AS decimal(26,2))")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return an unrounded ratio with negative zero normalized, or null if the denominator is zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator})) + 0D")
