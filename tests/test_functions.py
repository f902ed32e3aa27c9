from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytally.functions import numbers as N
from daytally.functions import text as X
from daytally.functions import timestamps as T


def test_float_text_matches_python_repr(spark):
    vals = [60.25, 61.0, 1e7, 12345678.9, 1e16, 1.5e-05, 0.0001, 0.001, 1.5e-4, -0.0, 2.5e20, 1 / 3, 100.0, -72.5]
    rows = spark.createDataFrame([(v,) for v in vals], "v double").select("v", N.float_text("v").alias("t")).collect()
    assert all(repr(r.v) == r.t for r in rows)


def test_round_binary_rounds_the_double(spark):
    cases = [(0.35, 1, 0.3), (2.675, 2, 2.67), (0.05, 1, 0.1), (1234567.25, 1, 1234567.2), (3.5, 0, 4.0)]
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(cases)], "i int, v double")
    got = []
    for i, (_, d, _) in enumerate(cases):
        got.append(df.where(F.col("i") == i).select(N.round_binary("v", d)).first()[0])
    assert got == [round(v, d) for v, d, _ in cases] == [e for *_, e in cases]


def test_strip_matches_python(spark):
    texts = ["  a b 　", "\x1c x\n", "", "\t\r\n", "a ", " mid dle\u0085"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(X.strip_ws("s")).collect()
    assert [r[0] for r in rows] == [t.strip() for t in texts]


def test_number_parsing(spark):
    texts = [" 72 ", "1,5", "NaN", "1e3", "5.", ".5", "12.5 kg", "", "null", "-0.25", "inf"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(N.to_double("s")).collect()
    assert [r[0] for r in rows] == [72.0, None, None, 1000.0, 5.0, 0.5, None, None, None, -0.25, None]


def test_health_timestamps(spark):
    texts = [
        "2024-03-01 08:00:00 +0800",
        "2024-03-01 08:00:00.000000 +0800",
        "2024-03-01 10:00:00 +0900",
        "2023-02-30 08:00:00 +0800",
        "2024-03-01 24:00:00 +0800",
        "2024-03-01T23:30:00Z",
        "03/01/2024",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        T.parse_health_ts("s").alias("p"), T.written_date("s").alias("d")
    ).collect()
    assert [r.p.valid for r in rows] == [True, True, True, False, False, False, False]
    # 08:00 +0800 to 10:00 +0900 is one hour
    assert rows[2].p.instant_s - rows[0].p.instant_s == 3600
    assert str(rows[5].d) == "2024-03-01" and rows[6].d is None and rows[3].d is None


def test_health_timestamp_ranges(spark):
    texts = [
        "2024-03-01 08:60:00 +0800",
        "2024-03-01 08:00:60 +0800",
        "2024-03-01 08:00:00 +2400",
        "2024-03-01 08:00:00 +0860",
        "2024-03-01 23:59:59.5 -2359",
        "2024-03-01 00:00:00 -0130",
        "2024-03-01 08:00:00 +08:00",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        T.parse_health_ts("s").alias("p"), T.written_date("s").alias("d")
    ).collect()
    assert [r.p.valid for r in rows] == [False, False, False, False, True, True, False]
    # the fraction counts towards the time of day; the offset does not move the day
    assert rows[4].p.tod_ns == 86399 * 1000000000 + 500000000 and str(rows[4].p.day) == "2024-03-01"
    assert rows[5].p.instant_s - rows[5].p.wall_s == 90 * 60
    # the written-date reader also accepts a colon in the offset
    assert str(rows[6].d) == "2024-03-01" and rows[0].d is None


def _expected_ts(year, month, day, hh, mi, ss, frac, sign, oh, om):
    """Plain-Python reading of one generated export timestamp: None when
    invalid, else (day, tod_ns, instant_s)."""
    import datetime as dt

    try:
        d = dt.date(year, month, day)
    except ValueError:
        return None
    if hh > 23 or mi > 59 or ss > 59 or oh > 23 or om > 59:
        return None
    if frac is not None and not 1 <= len(frac) <= 9:
        return None
    sod = hh * 3600 + mi * 60 + ss
    tod_ns = sod * 1000000000 + int(((frac or "") + "000000000")[:9])
    wall = (d - dt.date(1970, 1, 1)).days * 86400 + sod
    return d, tod_ns, wall - (1 if sign == "+" else -1) * (oh * 3600 + om * 60)


_ts_parts = st.tuples(
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.one_of(st.none(), st.text("0123456789", max_size=10)),
    st.sampled_from("+-"), st.integers(0, 25), st.integers(0, 61),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(_ts_parts, min_size=1, max_size=40))
@example([(2024, 2, 29, 23, 59, 59, "123456789", "-", 23, 59), (2023, 2, 29, 8, 0, 0, None, "+", 8, 0),
          (1970, 1, 1, 0, 0, 0, "5", "+", 0, 0), (2024, 12, 31, 12, 30, 15, "", "+", 5, 30)])
def test_health_timestamps_match_plain_python(spark, parts):
    texts = [
        f"{y:04d}-{mo:02d}-{d:02d} {hh:02d}:{mi:02d}:{ss:02d}{'' if fr is None else '.' + fr} {sg}{oh:02d}{om:02d}"
        for y, mo, d, hh, mi, ss, fr, sg, oh, om in parts
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string").select(
        "i", T.parse_health_ts("s").alias("p")
    ).collect()
    got = {r.i: (r.p.day, r.p.tod_ns, r.p.instant_s) if r.p.valid else None for r in rows}
    assert got == {i: _expected_ts(*p) for i, p in enumerate(parts)}


def test_sums_are_exact_in_any_partitioning(spark):
    from fractions import Fraction
    from random import Random

    from daytally.functions.numbers import PARTS, exact_parts, total_of, whole_mean, whole_total

    draw = Random(5)
    groups = [["0.0719999999999999", "0.0280000000000001", "0.2"], ["9007199254740993"], ["1", "1", "2"], ["-0.5", "-1.5", ".3"]]
    groups += [["1e14", "-3.25"], ["72.5"], ["73.5"], ["-2.5"], ["1e300"], ["72.25", "72.75"], ["73.25", "73.75"], ["72.4999999999", "72.5"], ["2.5", "2.50000000000000000001"], ["-7", "6.6"]]
    for _ in range(80):
        digits = [str(draw.randrange(10 ** draw.randrange(1, 17))) for _ in range(2 * draw.randrange(1, 9))]
        groups.append([f"{draw.choice('+-')}{a}.{b}" for a, b in zip(digits[::2], digits[1::2])])
    rows = [(k, v) for k, values in enumerate(groups) for v in values]
    parts = spark.createDataFrame(rows, "k int, v string").repartition(7).select("k", *exact_parts("v"))
    sums = parts.groupBy("k").agg(*[F.sum(c).alias(c) for c in PARTS], F.count("*").alias("n"))
    found = sums.select("k", total_of(*PARTS), whole_total(*PARTS), whole_mean(*PARTS, "n")).collect()
    for k, *got in found:
        exact = sum(map(Fraction, groups[k]))
        mean = exact / len(groups[k])
        assert got[:2] == [float(exact), round(exact) if abs(exact) < 2**63 else None]
        if abs(mean) < 1e9:
            assert got[2] == round(mean)
        elif abs(mean) < 2**63:
            # a large mean is as exact as a double, so next to a middle it can go either way
            assert abs(got[2] - mean) <= 0.5 + abs(mean) * 2.0**-51
        else:
            assert got[2] is None


def test_large_amounts_fail_no_job(spark):
    import datetime as dt

    from daytally.operators import activity as A

    day = dt.datetime(2025, 3, 1, 8)
    runs = spark.createDataFrame(
        [(k, 1, day + dt.timedelta(hours=k), 0, km, 60) for k, km in enumerate([1e14, 1e300, float("inf"), float("nan"), 0.5])],
        "run_id long, subject_id long, started_at timestamp, utc_offset_min int, distance_km double, moving_s long",
    )
    keys = spark.createDataFrame([(1, dt.date(2025, 3, 2)), (1, dt.date(2025, 3, 2))], "subject_id long, report_date date")
    totals = A.running_period_totals(runs, keys).collect()
    assert [r.yesterday_km for r in totals] == [1e300]
    sessions = spark.createDataFrame(
        [(1, 1, day, "a", "x", 1e13), (2, 1, day, "b", "x", 1e308), (3, 1, day, "a", "x", 0.25)],
        "session_id long, subject_id long, started_at timestamp, editor string, language string, seconds double",
    )
    shares = {r.editor: r.seconds for r in A.coding_time_share(sessions).collect()}
    assert shares == {"a": 1e13 + 0.25, "b": 1e308}
    assert A.coding_line_from_shares(A.coding_time_share(sessions)).count() == 1


def test_summary_dates_end_with_the_day(spark):
    from daytally.operators.typed import activity_summaries_typed
    from daytally.sources.tables import SCHEMAS

    rows = [(1, 1, k, date, *["1"] * 7) for k, date in enumerate(["2024-03-01", "2024-03-01\n", "2024-02-30"])]
    typed = activity_summaries_typed(spark.createDataFrame(rows, SCHEMAS["activity_summaries"])).orderBy("seq").collect()
    assert [str(r.date_components) for r in typed] == ["2024-03-01", "None", "None"]
