"""Russian display headings for the columns of the cure and inflow reports."""

from rollbook.functions.labels import MONTH_NAMES
from rollbook.settings import Settings


def cure_headings(settings: Settings) -> dict[str, str]:
    """Map cure report columns to headings. Each period is labelled with its start month."""
    period_headings = {
        "threshold": "Порог DPD",
        "bucket": "Бакет",
        "entry_date": "Дата входа",
        "entry_dpd": "Дни просрочки",
        "balance": "ОД",
    }
    starts = {"p1": settings.periods.p1_start, "p2": settings.periods.p2_start}
    labels = {
        period: MONTH_NAMES[start.month - 1].capitalize()
        for period, start in starts.items()
    }
    if labels["p1"] == labels["p2"]:
        labels = {period: f"{start:%d.%m.%Y}" for period, start in starts.items()}
    return {
        "deal_id": "Код сделки",
        "branch_id": "МФО",
        "product_group": "Продукт",
        **{
            f"{period}_{column}": f"{label}: {heading}"
            for period, label in labels.items()
            for column, heading in period_headings.items()
        },
        "status": "Статус",
    }


def inflow_headings(settings: Settings) -> dict[str, str]:
    """Map inflow report columns to headings."""
    opening = f"{settings.window.opening_date:%d.%m.%Y}"
    end = settings.window.end
    month = f"{MONTH_NAMES[end.month - 1].lower()} {end.year}"
    return {
        "deal_id": "Код сделки",
        "contract_no": "Номер договора",
        "customer_id": "Код контрагента",
        "customer_name": "Наименование клиента",
        "loan_type_name": "Описание типа кредита",
        "commercial_type_label": "Описание типа коммерческого кредита",
        "opening_date": "Дата знаменателя",
        "first_overdue_date": "Дата первого выхода в 1+",
        "opening_balance": f"Остаток ОД на {opening}",
        "event_balance": "Остаток ОД на дату выхода",
        "denominator": f"Итого ОД бакет 0 на {opening} (знаменатель)",
        "numerator": f"Итого ОД вышедших в 1+ за {month} (числитель)",
        "inflow_rate_pct": "Inflow Rate, %",
    }


REPORT_HEADINGS = {"cure_report": cure_headings, "inflow_report": inflow_headings}
