"""Report labels: product groups, cure statuses and captions for the inflow total."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.settings import Settings

# Product group keyed by (loan type name, customer type), using exact string matching. None is the
# fallback for customer types without their own entry; type 8 is an individual.
PRODUCT_GROUPS = {
    ("Микрозаем", None): "Микрозайм",
    ("Автокредит", None): "Автокредит",
    ("Ипотечный кредит", None): "Ипотека",
    ("Микрокредит", "8"): "Микрокредит (ФЛ)",
    ("Микрокредит", None): "Микрокредит ИП",
}
OTHER_PRODUCTS = "Другие кредиты"

# Display labels for the cure report statuses.
STATUS_LABELS = {
    "rolled": "Деградация (числитель)",
    "cured": "Не перешёл (cured)",
    "new_entry": "Вход только в мае",
    "other": "Прочее",
}

# Marker for the inflow report's total row, and the month names used in its caption.
TOTAL_MARKER = "★ ИТОГО INFLOW RATE"
MONTH_NAMES = "ЯНВАРЬ ФЕВРАЛЬ МАРТ АПРЕЛЬ МАЙ ИЮНЬ ИЮЛЬ АВГУСТ СЕНТЯБРЬ ОКТЯБРЬ НОЯБРЬ ДЕКАБРЬ".split()
# Month names in the prepositional case, used after "in".
_MONTH_NAMES_PREPOSITIONAL = "январе феврале марте апреле мае июне июле августе сентябре октябре ноябре декабре".split()


def product_group() -> Column:
    """Derive the product group from ``loan_type_name`` and ``customer_type``."""
    loan_type = F.col("loan_type_name")
    customer_type = F.col("customer_type")
    specific_cases, fallback_cases = [], []
    for (name, type_code), group in PRODUCT_GROUPS.items():
        if type_code is None:
            fallback_cases.append(F.when(loan_type == name, group))
        else:
            specific_cases.append(
                F.when((loan_type == name) & (customer_type == type_code), group)
            )
    return F.coalesce(*specific_cases, *fallback_cases, F.lit(OTHER_PRODUCTS))


def transition(
    roll_step: int, p1_col: str = "p1_threshold", p2_col: str = "p2_threshold"
) -> Column:
    """Classify the change in a loan's worst bucket entry between periods as a ``STATUS_LABELS`` key.

    "Cured" only means no threshold was crossed in the second period, not that the loan was repaid.
    A skipped, equal or lower bucket is "other". Returns null if neither period has an entry.
    """
    both_periods_sql = f"if({p2_col} - {p1_col} = {roll_step}, 'rolled', 'other')"
    p1_entry_sql = f"nvl2({p2_col}, {both_periods_sql}, 'cured')"
    return F.expr(f"nvl2({p1_col}, {p1_entry_sql}, nvl2({p2_col}, 'new_entry', NULL))")


def transition_status(
    roll_step: int, p1_col: str = "p1_threshold", p2_col: str = "p2_threshold"
) -> Column:
    """Return the display label for :func:`transition`."""
    labels = F.create_map(
        *(F.lit(text) for pair in STATUS_LABELS.items() for text in pair)
    )
    return labels[transition(roll_step, p1_col, p2_col)]


def format_status_month(status: Column, month: Column) -> Column:
    """Replace the default month (May) in a status label, if present, with the given date's month."""
    return F.replace(
        status,
        F.lit(_MONTH_NAMES_PREPOSITIONAL[4]),
        F.element_at(F.lit(_MONTH_NAMES_PREPOSITIONAL), F.month(month)),
    )


def total_caption(settings: Settings) -> str:
    """Build the inflow total's caption from the reporting month and deal types."""
    end = settings.window.end
    deal_types = "+".join(map(str, settings.scope.deal_types))
    return f"{MONTH_NAMES[end.month - 1]} {end.year} ({deal_types})"
