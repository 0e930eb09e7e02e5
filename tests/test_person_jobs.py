"""Person and household jobs compared with the same results stated in SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from surveyloom.plans import households as H
from surveyloom.plans import persons as P

from .compare import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (P.harmonise_persons, P.HARMONISED_PERSONS_SQL),
    (P.complete_persons, P.COMPLETE_PERSONS_SQL),
    (P.trim_area_module, P.TRIMMED_AREA_SQL),
    (P.attach_area, P.AREA_ATTACHED_SQL),
    (P.interview_dates, P.INTERVIEW_DATES_SQL),
    (P.price_level_factors, P.PRICE_LEVEL_FACTORS_SQL),
    (P.welfare_ppp, P.WELFARE_PPP_SQL),
    (P.poverty_flags, P.POVERTY_FLAGS_SQL),
    (P.wages_per_capita, P.WAGES_PER_CAPITA_SQL),
    (P.labor_income_per_capita, P.LABOR_INCOME_PER_CAPITA_SQL),
    (P.education_flags, P.EDUCATION_FLAGS_SQL),
    (P.labor_status_flags, P.LABOR_STATUS_FLAGS_SQL),
    (P.sector_flags, P.SECTOR_FLAGS_SQL),
    (P.dwelling_flags, P.DWELLING_FLAGS_SQL),
    (P.finished_material_flags, P.FINISHED_MATERIAL_FLAGS_SQL),
    (P.dictionary_schema, P.DICTIONARY_SCHEMA_SQL),
    (H.household_totals, H.HOUSEHOLD_TOTALS_SQL),
    (H.household_adult_education, H.HOUSEHOLD_ADULT_EDUCATION_SQL),
    (H.household_dependency_ratio, H.HOUSEHOLD_DEPENDENCY_RATIO_SQL),
    (H.household_head_attributes, H.HOUSEHOLD_HEAD_ATTRIBUTES_SQL),
    (H.household_outcomes, H.HOUSEHOLD_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    df = job(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_sql(duck(root), sql), df.columns)
