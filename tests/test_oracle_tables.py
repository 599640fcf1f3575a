"""Named analyses over the typed tables equal their DuckDB result statements."""

from __future__ import annotations

import pytest

from blotter.plans import codes as pc
from blotter.plans import spatial as ps
from tests.helpers import assert_same, duck

CASES = {
    "radial_density": (ps.radial_density, ps.RADIAL_DENSITY_SQL),
    "incident_centroid": (ps.incident_centroid, ps.INCIDENT_CENTROID_SQL),
    "located_incidents": (ps.located_incidents, ps.LOCATED_INCIDENTS_SQL),
    "incident_distances": (ps.incident_distances, ps.INCIDENT_DISTANCES_SQL),
    "incident_rings": (ps.incident_rings, ps.INCIDENT_RINGS_SQL),
    "radial_density_by_year": (ps.radial_density_by_year, ps.RADIAL_DENSITY_BY_YEAR_SQL),
    "radial_density_by_type": (ps.radial_density_by_type, ps.RADIAL_DENSITY_BY_TYPE_SQL),
    "radial_cumulative_share": (ps.radial_cumulative_share, ps.RADIAL_CUMULATIVE_SHARE_SQL),
    "centroid_by_year": (ps.centroid_by_year, ps.CENTROID_BY_YEAR_SQL),
    "centroid_by_district": (ps.centroid_by_district, ps.CENTROID_BY_DISTRICT_SQL),
    "distant_location_audit": (ps.distant_location_audit, ps.DISTANT_LOCATION_AUDIT_SQL),
    "dataset_profile": (pc.dataset_profile, pc.DATASET_PROFILE_SQL),
    "code_frequencies": (pc.code_frequencies, pc.CODE_FREQUENCIES_SQL),
    "join_coverage": (pc.join_coverage, pc.JOIN_COVERAGE_SQL),
    "missing_code_audit": (pc.missing_code_audit, pc.MISSING_CODE_AUDIT_SQL),
    "missing_code_candidates": (pc.missing_code_candidates, pc.MISSING_CODE_CANDIDATES_SQL),
    "indexed_code_list": (pc.indexed_code_list, pc.INDEXED_CODE_LIST_SQL),
    "normalize_codes": (pc.normalize_codes, pc.NORMALIZE_CODES_SQL),
    "code_table_audit": (pc.code_table_audit, pc.CODE_TABLE_AUDIT_SQL),
    "salted_code_dimension": (pc.salted_code_dimension, pc.SALTED_CODE_DIMENSION_SQL),
    "incidents_with_codes": (pc.incidents_with_codes, pc.INCIDENTS_WITH_CODES_SQL),
    "incidents_left_codes": (pc.incidents_left_codes, pc.INCIDENTS_LEFT_CODES_SQL),
    "orphan_incidents": (pc.orphan_incidents, pc.ORPHAN_INCIDENTS_SQL),
    "indexed_incidents": (pc.indexed_incidents, pc.INDEXED_INCIDENTS_SQL),
    "orphan_rate_by_year": (pc.orphan_rate_by_year, pc.ORPHAN_RATE_BY_YEAR_SQL),
    "arrest_rate_by_code": (pc.arrest_rate_by_code, pc.ARREST_RATE_BY_CODE_SQL),
    "indexed_incidents_by_month": (pc.indexed_incidents_by_month, pc.INDEXED_INCIDENTS_BY_MONTH_SQL),
    "district_code_matrix": (pc.district_code_matrix, pc.DISTRICT_CODE_MATRIX_SQL),
    "code_frequency_by_district": (pc.code_frequency_by_district, pc.CODE_FREQUENCY_BY_DISTRICT_SQL),
    "top_codes": (pc.top_codes, pc.TOP_CODES_SQL),
    "top_codes_per_district": (pc.top_codes_per_district, pc.TOP_CODES_PER_DISTRICT_SQL),
    "code_cogroup": (pc.code_cogroup, pc.CODE_COGROUP_SQL),
    "incident_ids_by_code": (pc.incident_ids_by_code, pc.INCIDENT_IDS_BY_CODE_SQL),
    "arrest_domestic_code_union": (pc.arrest_domestic_code_union, pc.ARREST_DOMESTIC_CODE_UNION_SQL),
    "arrest_domestic_code_intersection": (
        pc.arrest_domestic_code_intersection,
        pc.ARREST_DOMESTIC_CODE_INTERSECTION_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_result_sql(spark, name, which):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), which)
    fn, sql = CASES[name]
    assert_same(fn(spark, folder), duck(folder), sql)


def _extract_cases():
    from blotter.plans import extract as pe

    return {
        "column_null_profile": (pe.column_null_profile, pe.COLUMN_NULL_PROFILE_SQL),
        "category_text_variants": (pe.category_text_variants, pe.CATEGORY_TEXT_VARIANTS_SQL),
        "distinct_incident_rows": (pe.distinct_incident_rows, pe.DISTINCT_INCIDENT_ROWS_SQL),
        "duplicate_incident_audit": (pe.duplicate_incident_audit, pe.DUPLICATE_INCIDENT_AUDIT_SQL),
        "latest_updated_incidents": (pe.latest_updated_incidents, pe.LATEST_UPDATED_INCIDENTS_SQL),
        "description_word_counts": (pe.description_word_counts, pe.DESCRIPTION_WORD_COUNTS_SQL),
        "time_span_summary": (pe.time_span_summary, pe.TIME_SPAN_SUMMARY_SQL),
        "located_share_by_year": (pe.located_share_by_year, pe.LOCATED_SHARE_BY_YEAR_SQL),
        "incidents_as_of": (pe.incidents_as_of, pe.INCIDENTS_AS_OF_SQL),
        "incident_revision_summary": (pe.incident_revision_summary, pe.INCIDENT_REVISION_SUMMARY_SQL),
        "case_number_collisions": (pe.case_number_collisions, pe.CASE_NUMBER_COLLISIONS_SQL),
        "upsert_incident_revisions": (pe.upsert_incident_revisions, pe.UPSERT_INCIDENT_REVISIONS_SQL),
        "location_text_variants": (pe.location_text_variants, pe.LOCATION_TEXT_VARIANTS_SQL),
        "beat_district_mismatch": (pe.beat_district_mismatch, pe.BEAT_DISTRICT_MISMATCH_SQL),
    }


EXTRACT_NAMES = sorted(_extract_cases())


@pytest.mark.parametrize("name", EXTRACT_NAMES)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_extract_matches_result_sql(spark, name, which):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), which)
    fn, sql = _extract_cases()[name]
    assert_same(fn(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("name", ["partitioned_incident_export", "incident_text_export"])
def test_exports_match_result_sql(spark, name):
    import os

    from blotter.plans import exports
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    fn = getattr(exports, name)
    assert_same(fn(spark, folder), duck(folder), getattr(exports, f"{name.upper()}_SQL"))
