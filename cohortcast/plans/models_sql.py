"""DuckDB reference query for scoring with the preset scorecard. Fitted models have no SQL equivalent."""

from cohortcast.plans.inputs_sql import SCORED

SCORE_COHORT = (
    f"WITH {SCORED} SELECT row_id, dupersid, panel, score, predicted FROM scored"
)
