"""A stream started with a new checkpoint goes on after what an earlier one wrote. All records are made up."""

from pyspark.sql import functions as F

from streamtally.functions.headers import parse_decimal_long
from streamtally.operators.offsets import import_cells
from streamtally.sources.tables import read_log_stream
from streamtally.streaming import stateful
from streamtally.streaming.wordcounts import count_from_positions, read_interval_counts
from tests.test_streams import land


def run_twice(spark, scratch, run):
    """``run`` over a first file, then over a second one with another checkpoint."""
    land(f"{scratch}/a", "a.parquet", [(0, 0, "red blue", 1), (0, 1, "red", 7)])
    land(f"{scratch}/b", "b.parquet", [(0, 2, "red green", 2), (0, 3, "green", 8)])
    for name in "ab":
        run(read_log_stream(spark, f"{scratch}/{name}"), f"{scratch}/checkpoint-{name}")


def test_counts_and_previews_survive(spark, scratch):
    starts = spark.createDataFrame([], "topic string, partition int, start_offset bigint")
    run_twice(spark, scratch, lambda s, c: count_from_positions(s, starts, f"{scratch}/out", c, "test"))
    found = {(r.batch_start.second, r.word): r["count"] for r in read_interval_counts(spark, f"{scratch}/out").collect()}
    assert found == {(0, "red"): 2, (0, "blue"): 1, (0, "green"): 1, (6, "red"): 1, (6, "green"): 1}
    preview = spark.read.parquet(f"{scratch}/out/preview").where("micro_batch = 0").orderBy("batch_start", "rank").collect()
    assert [(r.batch_start.second, r["rank"], r.word) for r in preview] == [(0, 1, "blue"), (0, 2, "red"), (6, 1, "red")]


def test_mirrored_records_survive(spark, scratch):
    run_twice(spark, scratch, lambda s, c: stateful.mirror(s, f"{scratch}/out", c, "test", "copy"))
    found = spark.read.parquet(f"{scratch}/out/records").orderBy("offset").collect()
    assert [(r.offset, r.src_offset) for r in found] == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_daily_totals_add_up(spark, scratch):
    run_twice(spark, scratch, lambda s, c: stateful.daily_totals(s, f"{scratch}/totals", c))
    found = {r.word: r["count"] for r in stateful.daily_totals_table(spark, f"{scratch}/totals").read().collect()}
    assert found == {"red": 3, "blue": 1, "green": 2}


def test_running_totals_go_on(spark, scratch):
    run_twice(spark, scratch, lambda s, c: stateful.running_totals(s, f"{scratch}/out", c, "test"))
    found = {r.word: (r.total, r.last_batch_start.second) for r in stateful.running_totals_table(spark, f"{scratch}/out/totals").read().collect()}
    assert found == {"red": (3, 6), "blue": (1, 0), "green": (2, 6)}


def test_landed_records_survive(spark, scratch):
    run_twice(spark, scratch, lambda s, c: stateful.land_stream(s, f"{scratch}/out", c))
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out/log").collect()) == [0, 1, 2, 3]


def test_records_without_message_id_survive(spark, scratch):
    run_twice(spark, scratch, lambda s, c: stateful.first_landing_per_message(s, f"{scratch}/out", c, "test"))
    assert sorted(r.offset for r in stateful.read_first_landings(spark, f"{scratch}/out").collect()) == [0, 1, 2, 3]


def test_windows_survive(spark, scratch):
    for name, seconds in (("a", 1), ("b", 2000)):
        land(f"{scratch}/{name}", "1.parquet", [(0, seconds, name, seconds)])
        land(f"{scratch}/{name}", "2.parquet", [(0, seconds + 1, "later", seconds + 1000)])
        stateful.windowed_counts(read_log_stream(spark, f"{scratch}/{name}", 1), f"{scratch}/out", f"{scratch}/checkpoint-{name}", "test")
    assert {"a", "b"} <= {r.word for r in spark.read.parquet(f"{scratch}/out/windows").collect()}


def test_numbers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("5",), ("5\n",), ("-7",), (" 5",)], "t string")
    assert [r[0] for r in texts.select(parse_decimal_long(F.col("t"))).collect()] == [5, None, -7, None]


def test_a_partition_written_in_two_ways_has_one_position(spark):
    cells = [("t:g", "offset", "1", "10", 1), ("t:g", "offset", "01", "20", 2), ("t:h", "offset", "1", "5\n", 1)]
    positions, rejected = import_cells(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value string, version bigint"))
    assert [(r.group_id, r.partition, r.until_offset) for r in positions.collect()] == [("g", 1, 20)]
    assert [r.row_key for r in rejected.collect()] == ["t:h"]
