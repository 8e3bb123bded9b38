"""Loan-level expected credit loss (ECL) with IFRS 9-style staging."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.buckets import bucket_label, dpd_bucket
from rollbook.functions.columns import LOAN_KEY, alias_columns
from rollbook.functions.labels import product_group
from rollbook.models.markov import default_probabilities
from rollbook.operators.panel import (
    build_cure_panel,
    with_latest_attributes,
    get_state_at_cutoff,
)
from rollbook.plans.portfolio.migration import compute_bucket_transitions
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book


@dataclass(frozen=True)
class LossAssumptions:
    """Provisioning assumptions that cannot be derived from the loan book.

    The loss rates default to the Basel II foundation values for claims secured by real estate,
    claims secured by other collateral, and unsecured claims. See ``loss_given_default`` for the
    bank's observed recoveries.

    Attributes:
        stage_two_dpd: the DPD from which lifetime ECL applies instead of 12-month ECL.
        lifetime_months: the horizon used as a proxy for a loan's remaining lifetime.
    """

    loss_rates: Mapping[str, float] = field(
        default_factory=lambda: {"Ипотека": 0.35, "Автокредит": 0.40}
    )
    unsecured_loss_rate: float = 0.45
    stage_two_dpd: int = 31
    lifetime_months: int = 36

    def __post_init__(self) -> None:
        rates = (*self.loss_rates.values(), self.unsecured_loss_rate)
        if not all(0 <= rate <= 1 for rate in rates):
            raise ValueError("Loss rates must lie between 0 and 1")
        if self.lifetime_months < 12:
            raise ValueError(
                "A loan's lifetime horizon cannot be shorter than twelve months"
            )


def expected_credit_loss(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    *,
    assumptions: LossAssumptions = LossAssumptions(),
) -> DataFrame:
    """Compute ECL (exposure x PD x LGD) for each loan on the book at the cut-off.

    Stage 1 uses a 12-month horizon, stage 2 uses the lifetime horizon, and stage 3 is in default.
    Default probabilities are estimated from bucket transitions up to the cut-off. Overpaid loans
    have zero exposure; loans with no known balance are returned with a null provision for review.
    Loans missing from recent feeds use their state as of ``last_seen`` and are flagged ``stale``.
    """
    book = open_book(spark, source)
    cutoff = settings.periods.end
    transitions = compute_bucket_transitions(book, settings).where(
        f"month_end <= DATE'{cutoff}'"
    )
    # Safe to broadcast: one row per non-default bucket and horizon month, regardless of book size.
    pd_curve = F.broadcast(
        default_probabilities(transitions, settings, assumptions.lifetime_months)
    )

    product = product_group()
    loss_rate = F.lit(float(assumptions.unsecured_loss_rate))
    for group, rate in assumptions.loss_rates.items():
        loss_rate = F.when(product == group, float(rate)).otherwise(loss_rate)
    stage = f"if(dpd >= {settings.default_dpd}, 3, if(dpd >= {assumptions.stage_two_dpd}, 2, 1))"
    panel = build_cure_panel(book, settings, balances=True, customers=True)
    return (
        with_latest_attributes(
            get_state_at_cutoff(panel, book, settings, [*LOAN_KEY, "holders"]), book
        )
        .select(
            "*",
            *alias_columns(
                threshold=dpd_bucket("dpd", settings.thresholds), stage=stage
            ),
        )
        .selectExpr(
            "*", f"if(stage = 1, 12, {assumptions.lifetime_months}) AS horizon_months"
        )
        .join(pd_curve, ["threshold", "horizon_months"], "left")
        .select(
            *LOAN_KEY,
            *alias_columns(
                product_group=product,
                dpd="dpd",
                bucket=bucket_label("threshold", settings.thresholds),
                stage="stage",
                exposure="if(balance < 0, 0, balance)",
                default_probability="if(stage = 3, 1D, default_probability)",
                loss_given_default=loss_rate,
            ),
            "last_seen",
            "stale",
        )
        .selectExpr(
            "*", "exposure * default_probability * loss_given_default AS expected_loss"
        )
    )
