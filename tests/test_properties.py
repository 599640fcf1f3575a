"""Properties over generated tables: salting, join coverage, density totals, partitioning.

All rows are generated for the test; codes and positions are made up.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators import joins, profiling, spatial
from blotter.sources.codes import type_codes

CODE_POOL = ["110", "0110", "820", "0820", "31A", "031A", "9999", "1 A", "010A", "12345", ""]

facts_strategy = st.lists(
    st.tuples(
        st.sampled_from(CODE_POOL + [None]),
        st.one_of(st.none(), st.floats(41.6, 42.1, allow_nan=False)),
        st.one_of(st.none(), st.floats(-87.95, -87.5, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
)
codes_strategy = st.lists(
    st.tuples(st.sampled_from(CODE_POOL), st.sampled_from(["I", "N", "INDEX", "n", ""])), min_size=1, max_size=8
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _tables(spark, facts, codes):
    f = spark.createDataFrame(
        [(str(i), c, la, lo, "THEFT" if i % 2 else "theft ", None if i % 3 == 0 else "SMALL") for i, (c, la, lo) in enumerate(facts)],
        "id string, iucr string, latitude double, longitude double, primary_type string, description string",
    )
    raw = spark.createDataFrame(
        [(c, "P", "S", flag) for c, flag in codes], "code string, primary_desc string, secondary_desc string, index_flag string"
    )
    return f, type_codes(raw)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@SETTINGS
@given(facts=facts_strategy, codes=codes_strategy, factor=st.integers(1, 7))
def test_salted_equals_unsalted_for_any_factor(spark, facts, codes, factor):
    f, dim = _tables(spark, facts, codes)
    for how in ("inner", "left", "left_anti"):
        plain = joins.join_codes(f, dim, how, strategy="auto")
        salted = joins.join_codes(f, dim, how, strategy="salted", salt_factor=factor)
        assert _bag(plain) == _bag(salted)


@SETTINGS
@given(facts=facts_strategy, codes=codes_strategy)
def test_inner_plus_anti_covers_every_row_when_codes_are_unique(spark, facts, codes):
    f, dim = _tables(spark, facts, codes)
    unique = dim.dropDuplicates(["code"])
    inner = joins.join_codes(f, unique, "inner").select(*f.columns)
    anti = joins.join_codes(f, unique, "left_anti")
    assert _bag(inner.unionByName(anti)) == _bag(f)


@SETTINGS
@given(facts=facts_strategy, codes=codes_strategy)
def test_density_times_area_gives_the_binned_rows(spark, facts, codes):
    f, dim = _tables(spark, facts, codes)
    density = spatial.radial_density(f, dim).collect()
    counted = spatial.counted_rows(f, dim).count()
    total = sum(r["density"] * math.pi * (2 * r["ring"] + 1) for r in density)
    assert round(total) == counted == sum(r["n"] for r in density)


@SETTINGS
@given(facts=facts_strategy, codes=codes_strategy, parts=st.integers(1, 6))
def test_results_ignore_partitioning(spark, facts, codes, parts):
    f, dim = _tables(spark, facts, codes)
    g = f.repartition(parts)
    assert _bag(profiling.missing_code_audit(profiling.orphan_groups(f, dim))) == _bag(
        profiling.missing_code_audit(profiling.orphan_groups(g, dim))
    )
    a = [(r["ring"], r["n"]) for r in spatial.radial_density(f, dim).collect()]
    b = [(r["ring"], r["n"]) for r in spatial.radial_density(g, dim).collect()]
    assert a == b
    assert _bag(profiling.value_counts(f, "iucr")) == _bag(profiling.value_counts(g, "iucr"))
    assert profiling.join_coverage(f, dim).first()[0] == profiling.join_coverage(g, dim).first()[0]


@SETTINGS
@given(facts=facts_strategy)
def test_centroid_is_the_mean_of_located_rows(spark, facts):
    f, _ = _tables(spark, facts, [("110", "I")])
    [row] = spatial.centroid_report(f).collect()
    located = [(la, lo) for _, la, lo in facts if la is not None and lo is not None]
    assert row["n"] == len(located)
    if located:
        assert abs(row["latitude"] - sum(p[0] for p in located) / len(located)) < 1e-9
        assert row["map_url"].startswith("https://www.google.com/maps/search/")
    else:
        assert row["latitude"] is None and row["map_url"] is None
