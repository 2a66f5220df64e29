"""Load and update the warehouse's marketing tables."""

from pyspark.sql import DataFrame

from starloom.operators.joins import balanced_join, semi_join, anti_join
from starloom.plans import model
from starloom.plans.dimensions import load_dimension
from starloom.plans.facts import build_marketing_fact_rows
from starloom.plans.staging import STAGED_DEAL_COLUMNS, build_won_leads
from starloom.session import run_in_parallel
from starloom.sources.extracts import Sources
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft

# Deals whose lead has not arrived yet. Staging has no row for them, so they are stored separately.
PENDING_DEALS_TABLE = "waiting_deals"


def waiting_deals(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the distinct deals that have no matching lead."""
    return anti_join(
        deals.select("mql_id", *STAGED_DEAL_COLUMNS), leads, "mql_id", unique=True
    ).distinct()


def merge_leads(draft: Draft, batch: Sources) -> None:
    """Upsert new or corrected leads and deals into staging and their dimensions, regardless of arrival order."""
    load_dimension(draft, model.DIM_LEADS, batch)
    leads = draft.read(model.DIM_LEADS.name)
    incoming_deals = batch.distinct("closed_deals", *STAGED_DEAL_COLUMNS)
    affected_ids = (
        batch["marketing_leads"]
        .select("mql_id")
        .union(batch["closed_deals"].select("mql_id"))
    )
    # Incoming deals take precedence over staged or pending ones. Open leads are staged with null deal columns.
    staged_deals = (
        semi_join(draft.read("mql_staging"), affected_ids, "mql_id")
        .select(*incoming_deals.columns)
        .distinct()
    )
    deals = materialize(
        incoming_deals.union(
            anti_join(
                staged_deals.union(draft.read(PENDING_DEALS_TABLE)),
                incoming_deals,
                "mql_id",
            )
        )
    )
    staging_updates = balanced_join(
        semi_join(leads, affected_ids, "mql_id"), deals, "mql_id", "left"
    )
    steps = [
        lambda: draft.upsert("mql_staging", staging_updates, affected_ids),
        lambda: draft.replace(PENDING_DEALS_TABLE, waiting_deals(deals, leads)),
        lambda: load_dimension(
            draft, model.DIM_DEALS, Sources.of(closed_deals=staging_updates)
        ),
    ]
    run_in_parallel(draft.spark, steps)


def write_marketing_fact(draft: Draft) -> None:
    """Rebuild ``temp_mql`` and the marketing fact from the staged leads and the sellers with sales."""
    won_leads = draft.replace(
        "temp_mql",
        build_won_leads(draft.read("mql_staging"), draft.read(model.DIM_SELLER.name)),
    )
    draft.replace(
        model.FACT_MARKETING.name, build_marketing_fact_rows(draft, won_leads)
    )
