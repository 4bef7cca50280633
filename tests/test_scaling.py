"""Tests for query plans and for the code paths that handle large or skewed data, triggered by lowering thresholds."""

import random
from string import ascii_letters

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from penstock.cli import QUERIES
from penstock.functions.times import DAY, MINUTE, SECOND, timestamp_ntz_literal
from penstock.operators import correlation
from penstock.operators.readings import point_readings
from penstock.operators.series import build_telemetry_series
from penstock.plans import sql
from penstock.plans.defaults import RUN_TIME
from penstock.scaling import graphs, joins, quantiles, slices
from penstock.scaling.batches import split_into_batches
from penstock.scaling.numbering import with_position
from penstock.schemas import DOUBLE, LONG, MEASUREMENTS, TEXT, TIME, schema_of
from penstock.session import settings, create_small_df
from penstock.sinks.stored_table import StoredTable
from penstock.sources.tables import Tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import HOT_POINT_ID

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
LINKS_SCHEMA = schema_of(graph=TEXT, node=TEXT, link=LONG)


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_shuffle_lookup_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    facts_df = spark.range(0, 60_000, 1, 24).select(
        when(col("id") % 4 > 0, 7).otherwise(col("id")).alias("key")
    )
    with settings(spark, {**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "8"}):
        joined_df = joins.lookup_join(
            facts_df, spark.range(60_000).toDF("key"), ["key"]
        )
        assert "Broadcast" not in get_query_plan(joined_df, capsys)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000


@pytest.mark.parametrize("rows_per_slice", [0, 300])
@pytest.mark.parametrize(
    "name",
    [
        "daily_flow_volume",
        "totalizer_daily_volume",
        "pump_run_cycles",
        "stuck_sensor_runs",
        "rolling_spikes",
        "pressure_flow_asof",
    ],
)
def test_narrow_slices_do_not_change_results(
    spark, odd_folder, monkeypatch, name, rows_per_slice
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", rows_per_slice)
    assert_same_rows(
        QUERIES[name](spark, odd_folder), run_sql(odd_folder, sql.get_query_sql(name))
    )


@pytest.mark.parametrize("width", [DAY, 6 * 60 * MINUTE, MINUTE])
def test_rolling_moments_match_brute_force(spark, width):
    rng = random.Random(2)
    timestamps = sorted(
        {
            RUN_TIME + rng.randrange(200) * 30 * MINUTE + rng.randrange(3) * SECOND
            for _ in range(300)
        }
    )
    values = [1e15 if i == 20 else 1e6 + rng.random() for i in range(len(timestamps))]
    rows = [(1, ts, value) for ts, value in zip(timestamps, values)]
    sequence_df = create_small_df(
        spark, rows, schema_of(point_id=LONG, measure_datetime=TIME, value=DOUBLE)
    )
    result = collect_sorted_rows(
        slices.with_rolling_moments(
            sequence_df.withColumn("slice_width", lit(width)), DAY
        )
    )
    assert result[0][3:] == (0, None, None)
    for _, ts, _, *moments in result[1:]:
        window = [
            value
            for other_ts, value in zip(timestamps, values)
            if ts - DAY <= other_ts < ts
        ]
        assert moments == [
            len(window),
            pytest.approx(np.mean(window), 1e-12),
            pytest.approx(np.std(window), 1e-6),
        ]


def test_only_hot_points_get_narrow_slices(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 300)
    readings_df = point_readings(Tables(spark, odd_folder).measurements())
    widths_df = readings_df.select(
        col("point_id") == HOT_POINT_ID, slices.slice_width(readings_df, "point_id")
    ).distinct()
    assert sorted(widths_df.collect()) == [(False, DAY), (True, MINUTE)]


def test_quantiles_of_large_groups_are_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "ROWS_IN_MEMORY", 5000)
    rng = np.random.default_rng(1)
    groups = [
        rng.lognormal(size=60_000),
        rng.integers(3, size=9000) * 1.0,
        np.ones(6000),
        rng.random(11),
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    df = create_small_df(spark, rows, schema_of(key=LONG, value=DOUBLE))
    result = collect_sorted_rows(
        quantiles.exact_quantiles(df, ["key"], probabilities, [count("*").alias("n")])
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in enumerate(groups)
    ]
    np.testing.assert_allclose(result, expected, rtol=1e-12)


def test_small_sensor_blocks_do_not_change_subnet_correlations(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(correlation, "SENSORS_PER_BLOCK", 3)
    name = "subnet_sensor_correlation"
    assert_same_rows(
        QUERIES[name](spark, odd_folder), run_sql(odd_folder, sql.get_query_sql(name))
    )


def test_positions_are_consecutive_across_partitions(spark):
    with settings(spark, {**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "7"}):
        numbered_rows = collect_sorted_rows(with_position(spark.range(500), desc("id")))
    assert numbered_rows == [(i, 500 - i) for i in range(500)]


def test_batches_contain_each_row_exactly_once(spark, odd_folder):
    consumption_df = Tables(spark, odd_folder).consumption()
    first_df, *remaining_dfs = split_into_batches(consumption_df, "ref_date", 4)
    assert_same_rows(
        first_df.union(remaining_dfs[0])
        .union(remaining_dfs[1])
        .union(remaining_dfs[2]),
        consumption_df,
    )


def build_chain_links(nodes, first_link_id):
    return [
        ("g", node, first_link_id + i + offset)
        for i, node in enumerate(nodes)
        for offset in (0, 1)
    ]


def test_long_chain_and_high_degree_link_each_form_one_component(spark):
    chain_nodes = [f"c{i}" for i in random.Random(1).sample(range(1000, 9999), 300)]
    star_nodes = [f"w{i:04}" for i in range(2000)]
    links = [
        *build_chain_links(chain_nodes, 0),
        *(("g", node, -1) for node in star_nodes),
        ("other", chain_nodes[0], -1),
    ]
    result_df = (
        graphs.find_connected_components(create_small_df(spark, links, LINKS_SCHEMA))
        .groupBy("graph", "component")
        .count()
    )
    assert collect_sorted_rows(result_df) == [
        ("g", min(chain_nodes), 300),
        ("g", "w0000", 2000),
        ("other", chain_nodes[0], 1),
    ]


def test_large_component_edges_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    node_col = col("id").alias("node")
    smaller_col = when(col("id") % 2 == 0, 0).otherwise(col("id") - 2).alias("smaller")
    edges_df = spark.range(2, 60_002, 1, 24).select(
        lit(1).alias("graph"), node_col, smaller_col
    )
    with settings(spark, {**SHUFFLE_JOIN_CONF, "spark.sql.shuffle.partitions": "8"}):
        rewired_df = graphs._large_star(edges_df)
        partition_sizes = [
            size
            for _, size in rewired_df.groupBy(spark_partition_id())
            .agg(count("smaller"))
            .collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_nearest_source_search_handles_long_chains_and_breaks_ties_by_smallest_source(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "HOPS_BEFORE_SPLITTING", 1)
    monkeypatch.setattr(graphs, "LINKS_IN_MEMORY", 100)
    long_chain = [f"a{i:02}" for i in range(41)]
    short_chain = ["b0", "b1", "b2", "b3"]
    star_nodes = [f"c{i}" for i in range(200)]
    links = [
        *build_chain_links(long_chain[::-1], 0),
        *build_chain_links(short_chain, 100),
        *(("g", node, 104) for node in star_nodes),
        ("g", "cut off", -1),
    ]
    links_df = create_small_df(spark, links, LINKS_SCHEMA)
    result_df = graphs.find_nearest_sources(
        links_df, links_df.filter(col("node").isin("a00", "a40", "b0"))
    )
    assert collect_sorted_rows(result_df, "node", "hops", "source") == sorted(
        [
            (node, min(i, 40 - i), "a00" if i <= 20 else "a40")
            for i, node in enumerate(long_chain)
        ]
        + [(node, i, "b0") for i, node in enumerate(short_chain)]
        + [(node, 4, "b0") for node in star_nodes]
    )


def test_components_and_nearest_sources_of_random_graphs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "HOPS_BEFORE_SPLITTING", 2)
    rng = random.Random(4)
    links = []
    sources = []
    expected_components = []
    expected_nearest = []
    for graph in map(str, range(60)):
        node_links = {
            (rng.choice(ascii_letters), rng.randrange(45))
            for _ in range(rng.randrange(1, 90))
        }
        nodes = sorted({node for node, _ in node_links})
        source_nodes = rng.sample(nodes, min(3, len(nodes)))
        links += [(graph, *pair) for pair in node_links]
        sources += [(graph, node, 0) for node in source_nodes]
        for node in nodes:
            hops = {node: 0}
            for depth in range(1, len(nodes)):
                visited_links = {link for other, link in node_links if other in hops}
                hops = {
                    other: depth for other, link in node_links if link in visited_links
                } | hops
            expected_components.append((graph, node, min(hops)))
            if reachable := [
                (hops[source], source) for source in source_nodes if source in hops
            ]:
                expected_nearest.append((graph, node, *min(reachable)))
    links_df = create_small_df(spark, links, LINKS_SCHEMA)
    assert collect_sorted_rows(graphs.find_connected_components(links_df)) == sorted(
        expected_components
    )
    assert collect_sorted_rows(
        graphs.find_nearest_sources(
            links_df, create_small_df(spark, sources, LINKS_SCHEMA)
        )
    ) == sorted(expected_nearest)


def test_telemetry_series_uses_one_pruned_scan_with_pushdown_and_no_python_udfs(
    spark, sample_folder, capsys
):
    tables = Tables(spark, sample_folder)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(
            build_telemetry_series(
                tables.measurements(RUN_TIME - DAY, RUN_TIME), tables.exported()
            ),
            capsys,
        )
    (scan,) = [line for line in plan.splitlines() if "measurements.parquet" in line]
    assert "GreaterThanOrEqual(measure_datetime" in scan and "received_at" not in scan
    assert "partial_avg" in plan and "Python" not in plan and "Arrow" not in plan


def test_flow_readings_are_shuffled_only_by_slice(spark, sample_folder, capsys):
    plan = get_query_plan(QUERIES["daily_flow_volume"](spark, sample_folder), capsys)
    assert "SortAggregate" not in plan
    assert not any(
        "Exchange" in line and "measure_datetime" in line for line in plan.splitlines()
    )


@pytest.fixture
def fresh_session(spark):
    """Return a session with no explicit partition sizes and no splitting to fill idle cores, as for a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


@pytest.fixture(scope="module")
def large_folder(spark, tmp_path_factory):
    """Return a folder containing over 20 MB of readings in a single Parquet file."""
    folder = tmp_path_factory.mktemp("large")
    timestamp_col = timestamp_ntz_literal(RUN_TIME) + lit(SECOND) * col("id")
    readings_df = spark.range(0, 1_000_000, 1, 1).select(
        xxhash64("id"), timestamp_col, rand(1), timestamp_col
    )
    readings_df.toDF(*MEASUREMENTS.names).write.parquet(
        str(folder / "measurements.parquet")
    )
    return folder


def test_large_stored_table_is_read_in_multiple_partitions(
    spark, fresh_session, large_folder, tmp_path
):
    readings_df = Tables(spark, large_folder).measurements()
    StoredTable(spark, tmp_path, "shard").append(
        readings_df.withColumn("shard", lit(0))
    )
    assert StoredTable(fresh_session, tmp_path).read().rdd.getNumPartitions() > 1


def test_overlapping_runs_does_not_shuffle_exploded_rows(spark, odd_folder, capsys):
    with settings(spark, SHUFFLE_JOIN_CONF):
        plan = get_query_plan(QUERIES["overlapping_runs"](spark, odd_folder), capsys)
    assert "Exchange" not in plan[: plan.index("Generate explode")]


def test_readings_scan_uses_small_partitions_unless_overridden_by_session(
    fresh_session, large_folder
):
    assert Tables(fresh_session, large_folder).measurements().rdd.getNumPartitions() > 1
    fresh_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        Tables(fresh_session, large_folder).measurements().rdd.getNumPartitions() == 1
    )


def test_shuffled_readings_are_not_coalesced_into_large_partitions(
    fresh_session, large_folder
):
    assert (
        Tables(fresh_session, large_folder)
        .measurements()
        .repartition("pointconfig_id")
        .rdd.getNumPartitions()
        > 1
    )
