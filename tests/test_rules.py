"""Scoring rules on small hand-built rows, with expected values worked out by hand.

All names, ids and scores below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rallyline.functions import text
from rallyline.operators import flags, sets

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)

# sets before, game score, point score -> tiebreak, deuce, game point, set point, match point
FLAG_TABLE = [
    ((0, 0), "0 - 0", "0:0", (False, False, False, False, False)),
    ((0, 0), "1 - 0", "30:30", (False, False, False, False, False)),
    ((0, 0), "1 - 0", "40:40", (False, True, False, False, False)),
    ((0, 0), "1 - 0", "40:A", (False, False, True, False, False)),
    ((0, 0), "5 - 2", "40:15", (False, False, True, True, False)),
    ((1, 0), "5 - 2", "30:40", (False, False, True, False, False)),
    ((1, 0), "5 - 4", "A:40", (False, False, True, True, True)),
    ((1, 0), "5 - 5", "40:0", (False, False, True, False, False)),
    ((1, 0), "5 - 6", "0:40", (False, False, True, True, False)),
    ((0, 0), "6 - 6", "5-5", (True, False, False, False, False)),
    ((0, 0), "6 - 6", "5-4", (True, False, False, False, False)),
    ((0, 0), "6 - 6", "6-5", (True, False, True, True, False)),
    ((0, 0), "6-6", "6-6", (True, True, False, False, False)),
    ((1, 1), "6 - 6", "9:10", (True, False, True, True, True)),
    ((0, 0), "6 - 6", "6 - 5", (True, False, False, False, False)),
    ((0, 0), "bad", "40:0", (False, False, True, False, False)),
    ((0, 0), "5 - 2", "bad", (False, False, False, False, False)),
    ((0, 0), "6 - 6", "A:6", (True, False, False, False, False)),
    ((0, 0), None, None, (False, False, False, False, False)),
]


def test_flag_table(spark):
    rows = [(i, s1, s2, g, p) for i, ((s1, s2), g, p, _) in enumerate(FLAG_TABLE)]
    df = spark.createDataFrame(rows, "i int, set_score_team_1 int, set_score_team_2 int, game_score_start string, "
                                     "point_score_start string")
    scored = flags.add_key_points(flags.add_leader(flags.add_tiebreak_deuce(flags.parse_scores(df))), 2)
    got = {r["i"]: tuple(r[c] for c in flags.SILVER_POINT_COLUMNS[-5:]) for r in scored.collect()}
    for i, (_, g, p, want) in enumerate(FLAG_TABLE):
        assert got[i] == want, (g, p)


def test_point_tokens_keep_inner_spaces(spark):
    df = spark.createDataFrame([("15 : 0",), ("0:15 ",), ("nan:40",), ("40;30",), ("AD-40",), ("",)], "point_score_start string")
    parsed = flags.parse_scores(df.withColumn("game_score_start", F.lit("1 - 1")))
    got = [(r["point_score_team_1"], r["point_score_team_2"]) for r in parsed.collect()]
    assert got == [("15 ", "0"), ("0", "15 "), (None, "40"), (None, None), ("AD", "40"), (None, None)]


# closing game score, closing point score -> winner
WINNER_TABLE = [
    ("5 - 2", "40:30", 1),
    ("5 - 6", "0:40", 2),
    ("6 - 6", "5-6", 2),
    ("6 - 6", "6-6", 0),
    ("3 - 3", "30:15", 1),
    ("3 - 3", "A:40", 0),
    ("2 - 1", "0:40", 1),
    ("bad", "40:0", 0),
    ("6 -", "40:0", 0),
]


def test_set_winner_table(spark):
    rows = [(7, i + 1, 1, g, 1, p, T0) for i, (g, p, _) in enumerate(WINNER_TABLE)]
    df = spark.createDataFrame(rows, "match_id long, set_number int, game_number int, game_score_start string, "
                                     "point_number int, point_score_start string, created_at timestamp")
    got = {r["set_number"]: r["winner"] for r in sets.set_results(df).collect()}
    assert [got[i + 1] for i in range(len(WINNER_TABLE))] == [w for _, _, w in WINNER_TABLE]


def _points(spark, rows):
    return spark.createDataFrame(rows, "match_id long, set_number int, game_number int, game_score_start string, "
                                       "point_number int, point_score_start string, created_at timestamp")


def test_set_scores_reset_for_every_match(spark):
    # Match 1 ends 2-0 for team 1; match 2 must still start at 0-0.
    rows = [
        (1, 1, 10, "5 - 3", 1, "40:0", T0), (1, 2, 9, "5 - 3", 1, "40:0", T0), (1, 3, 1, "0 - 0", 1, "0:0", T0),
        (2, 1, 1, "0 - 0", 1, "0:0", T0), (2, 2, 1, "0 - 0", 1, "0:0", T0),
    ]
    out = {(r["match_id"], r["set_number"]): (r["set_score_team_1"], r["set_score_team_2"])
           for r in sets.set_results(_points(spark, rows)).collect()}
    assert out[(1, 1)] == (0, 0) and out[(1, 2)] == (1, 0) and out[(1, 3)] == (2, 0)
    assert out[(2, 1)] == (0, 0) and out[(2, 2)] == (0, 0)


def test_closing_row_prefers_latest_load_on_ties(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [(3, 1, 12, "6 - 6", 9, "6-7", T0), (3, 1, 12, "6 - 6", 9, "8-6", later), (3, 1, 3, "2 - 0", 4, "40:0", later)]
    result = sets.set_results(_points(spark, rows)).collect()
    assert [r["winner"] for r in result] == [1]


def test_match_results_and_null_sets(spark):
    rows = [
        (4, 1, 9, "5 - 3", 1, "40:0", T0), (4, 2, 9, "3 - 5", 1, "0:40", T0), (4, 3, 9, "5 - 4", 1, "A:40", T0),
        (4, None, None, "5 - 0", 1, "40:0", T0),
    ]
    pts = _points(spark, rows)
    by_set = {r["set_number"]: r for r in sets.set_results(pts).collect()}
    assert (by_set[None]["set_score_team_1"], by_set[None]["set_score_team_2"]) == (0, 0)
    assert (by_set[3]["set_score_team_1"], by_set[3]["set_score_team_2"]) == (1, 1)
    res = sets.match_results(sets.set_results(pts)).collect()[0]
    assert (res["set_count"], res["sets_team_1"], res["sets_team_2"], res["winner"]) == (3, 2, 1, 1)


def _player(name, side):
    return {"id": None, "self": None, "name": name, "side": side, "connections": None}


# team as (name, side) pairs -> backhand, drive
SIDES_TABLE = [
    ([("X", "drive"), ("Y", "backhand")], ("Y", "X")),
    ([("X", "DRIVE"), ("Y", "Backhand")], ("Y", "X")),
    ([("X", None), ("Y", None)], ("X", "Y")),
    ([("X", "drive"), ("Y", None)], ("X", "X")),
    ([("X", "backhand"), ("Y", "backhand")], ("Y", "Y")),
    ([("X", None)], ("X", None)),
    ([("X", " drive"), ("Y", None)], ("X", "Y")),
    ([], (None, None)),
    (None, (None, None)),
]


@pytest.mark.parametrize(
    "duration,minutes",
    [("01:35", 95.0), ("00:45:30", 45.0), (None, None), ("abc", None), ("90", None), ("1h35", None), ("", None),
     (" 01 : 35 ", 95.0), ("1.5:10", None)],
)
def test_duration_minutes(spark, duration, minutes):
    df = spark.createDataFrame([(duration,)], "d string")
    assert df.select(text.duration_minutes("d").alias("m")).first()["m"] == minutes


@pytest.mark.parametrize("value,day", [("2026-10-01", dt.date(2026, 10, 1)), ("2026-02-30", None), ("2026-1-01", None),
                                        ("01/10/2026", None), (None, None), ("2026-10-01 ", None)])
def test_iso_date(spark, value, day):
    df = spark.createDataFrame([(value,)], "d string")
    assert df.select(text.iso_date("d").alias("x")).first()["x"] == day


def test_flag_implications_and_team_swap(spark, odd):
    pts = spark.read.parquet(f"{odd}/point_rows.parquet")
    flagged = flags.flag_points(pts)
    bad = flagged.where(
        (F.col("is_match_point") & ~F.col("is_set_point"))
        | (F.col("is_set_point") & ~F.col("is_game_point"))
        | (F.col("is_deuce") & F.col("is_game_point"))
    )
    assert bad.count() == 0
    assert flagged.count() == pts.count()

    def swap(c, seps):
        return F.regexp_replace(c, f"^([^{seps}]*)([{seps}])([^{seps}]*)$", "$3$2$1")

    swapped = pts.withColumn("game_score_start", swap(F.col("game_score_start"), "\\-")).withColumn(
        "point_score_start", swap(F.col("point_score_start"), ":\\-")
    )
    key = ["match_id", "set_number", "game_number", "point_number", "created_at"]
    flag_cols = ["is_tiebreak", "is_deuce", "is_game_point", "is_set_point", "is_match_point"]
    a = flagged.select(*key, *flag_cols)
    b = flags.flag_points(swapped).select(*key, *flag_cols)
    # Rows whose texts do not swap cleanly (junk, spaces around ':') are compared too; flags must still agree.
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioning_does_not_change_results(spark, odd):
    pts = spark.read.parquet(f"{odd}/point_rows.parquet")
    cols = [c for c in flags.SILVER_POINT_COLUMNS if c != "created_at"]
    one = flags.flag_points(pts.repartition(1)).select(*cols)
    many = flags.flag_points(pts.repartition(7, "created_at")).select(*cols)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_empty_input_writes_nothing(spark, tmp_path):
    from rallyline.plans.scoring import build_silver_points
    from rallyline.schemas import BRONZE_POINT

    empty = spark.createDataFrame([], BRONZE_POINT)
    target = str(tmp_path / "silver")
    out = build_silver_points(empty, target)
    assert out.count() == 0
    assert out.columns == flags.SILVER_POINT_COLUMNS
    assert not (tmp_path / "silver").exists()


def test_silver_plan_shape(spark, sf001):
    pts = spark.read.parquet(f"{sf001}/point_rows.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = flags.silver_points(pts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Python" not in plan
    # Point rows are shuffled once, for the join with the per-set scores. The
    # other exchanges carry per-set rows: the closing aggregate, the set window,
    # the set side of the join, and a count of rows per set over two narrow
    # columns that finds the sets to split.
    assert plan.count("Exchange hashpartitioning") == 5
    # The list of sets to split is broadcast once and reused for both join sides.
    assert plan.count("BroadcastExchange") - plan.count("ReusedExchange") == 1
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "text_value,tokens",
    [("  :0", (" ", "0")), ("0:  ", ("0", " ")), ("\t :\t", (" ", "\t")), (" a : b ", ("a ", "b ")),
     ("A-40 ", ("A", "40 ")), ("\x0b5-4", ("5", "4")), ("1:2:3", (None, None)), ("nan-nan", (None, None))],
)
def test_point_tokens_white_space_edges(spark, text_value, tokens):
    df = spark.createDataFrame([(text_value, "1 - 1")], "point_score_start string, game_score_start string")
    row = flags.parse_scores(df).first()
    assert (row["point_score_team_1"], row["point_score_team_2"]) == tokens


@pytest.mark.parametrize(
    "num,den,want",
    [(100, 16, 6.2), (300, 16, 18.8), (1250, 1000, 1.2), (1350, 1000, 1.4), (1, 3, 0.3), (2, 3, 0.7),
     (0, 5, 0.0), (5, 0, None), (7, 7, 1.0)],
)
def test_half_even_ratio_ties(spark, num, den, want):
    from rallyline.functions.numeric import half_even_ratio

    df = spark.createDataFrame([(num, den)], "k long, n long")
    assert df.select(half_even_ratio(F.col("k"), F.col("n")).alias("r")).first()["r"] == want
