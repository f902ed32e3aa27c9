"""Section rules on small landed payloads.  All bodies are made up for the tests."""

import datetime as dt
import json

from daytally.operators import activity as A
from daytally.operators import digest as D
from daytally.operators import feeds as FD
from daytally.operators import sections as S

SCHEMA = (
    "payload_id long, subject_id long, report_date date, feed string, request_key string, status int, "
    "body string, error string, fetched_at timestamp"
)
DAY = dt.date(2024, 3, 1)
TS = dt.datetime(2024, 3, 1, 6, 0, 0)


def payloads(spark, rows):
    """rows: (payload_id, feed, request_key, status, body, error[, subject, day])"""
    full = []
    for r in rows:
        pid, feed, key, status, body, error = r[:6]
        subject = r[6] if len(r) > 6 else 1
        day = r[7] if len(r) > 7 else DAY
        if not isinstance(body, (str, type(None))):
            body = json.dumps(body)
        full.append((pid, subject, day, feed, key, status, body, error, TS))
    return spark.createDataFrame(full, SCHEMA)


def texts(df):
    return {(r.subject_id, str(r.report_date)): r.text for r in df.collect()}


def latest(spark, rows):
    return S.latest_usable_by_feed(FD.classify_payloads(payloads(spark, rows)))


def test_usable_reasons(spark):
    p = payloads(spark, [
        (1, "weather", "Oslo", None, None, "timeout"),
        (2, "weather", "Oslo", 200, None, "boom"),
        (3, "weather", "Oslo", 503, "{}", None),
        (4, "weather", "Oslo", 200, '{"a": 1', None),
        (5, "weather", "Oslo", 200, '{"a": 1} trailing', None),
        (6, "trending", "", 200, "<html>", None),
        (7, "quote", "daily", 200, {"data": {"text": "x"}}, None),
        (7, "quote", "daily", 200, {"data": {"text": "x"}}, None),
    ])
    got = {r.payload_id: (r.usable, r.reason) for r in FD.usable_payloads(p).collect()}
    assert got == {
        1: (False, "error"), 2: (False, "error"), 3: (False, "http_503"), 4: (False, "parse"),
        5: (False, "parse"), 6: (True, None), 7: (True, None),
    }


def test_repeated_keys_are_valid_json(spark):
    rows = [(1, "poem", "", 200, '{"a": 1, "a": 2}', None), (2, "poem", "", 200, '{"a": 1} x', None)]
    got = {r.payload_id: r.reason for r in FD.usable_payloads(payloads(spark, rows)).collect()}
    assert got == {1: None, 2: "parse"}


def test_decoding_replaces_only_invalid_bytes(spark):
    bodies = [
        b"\xf0\x9f\x98A", b"\xc0\x80", b"\xed\xa0\x80", b"ok\xe6\x98", b"\xef\xbb\xbfa\x00", b"", None, "晴 ok".encode()
    ]
    rows = [(i, 1, DAY, "poem", "", 200, b, None, TS) for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, SCHEMA.replace("payload_id", "response_id").replace("body string", "body binary"))
    got = [r.body for r in FD.decode_responses(raw).orderBy("payload_id").collect()]
    assert got == ["\ufffdA", "\ufffd" * 2, "\ufffd" * 3, "ok\ufffd", "\ufeffa\0", "", None, "晴 ok"]


def test_trending_history(spark):
    def page(*names):
        return "".join(f'<a href="/{n}">' for n in names)

    def day(n):
        return dt.date(2024, 2, 27) + dt.timedelta(n)

    rows = [
        (1, "trending", "python", 200, page("login/x", "a/b", "c/d"), None, 1, day(0)),
        (2, "trending", "python", 200, page("c/d", "c/d", "a/b"), None, 2, day(0)),
        (3, "trending", "python", 200, page("x/y", "z/z", "c/d"), None, 1, day(1)),
        (4, "trending", "python", 200, page("c/d"), None, 1, day(4)),
        (5, "trending", "", 200, page("c/d"), None, 1, day(5)),
    ]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in S.trending_history(latest(spark, rows + rows[:1])).collect()}
    assert got[("Python", "c/d")] == (3, day(0), day(4), 1, 2)
    assert got[("Python", "a/b")] == (1, day(0), day(0), 1, 1)
    assert got[("All", "c/d")] == (1, day(5), day(5), 1, 1)


def test_calendar_header(spark):
    keys = spark.createDataFrame([(1, DAY), (1, dt.date(2025, 12, 31))], "subject_id long, report_date date")
    got = texts(S.calendar_header(keys))
    assert got[(1, "2024-03-01")] == (
        "# 📅 每日简报 - 2024年03月01日 星期五\n\n2024 年已过去 16.7% (61/366)，今年还剩下 305 天，要珍惜时间哦！"
    )
    assert got[(1, "2025-12-31")].endswith("2025 年已过去 100.0% (365/365)，今年还剩下 0 天，要珍惜时间哦！")


def test_weather(spark):
    l = latest(spark, [
        (1, "weather", "Oslo", 200, {"current_condition": [{"weatherDesc": [{"value": " Sunny "}]}], "weather": [{"mintempC": "1", "maxtempC": "7"}]}, None),
        (2, "weather", "Oslo", 200, {"current_condition": [{"weatherDesc": [{"value": "Sleet"}]}]}, None, 2),
        (3, "weather", "Oslo", 200, [1, 2], None, 3),
    ])
    got = texts(S.weather_line(l))
    assert got == {(1, "2024-03-01"): "Oslo：晴朗，1°C - 7°C", (2, "2024-03-01"): "Oslo：Sleet，N/A°C - N/A°C"}


def test_prices(spark):
    l = latest(spark, [
        (1, "gold", "au", 200, {"data": {"f43": "123456"}}, None),
        (2, "bitcoin", "usd", 200, {"bitcoin": {"usd": 1000.5}}, None),
        (3, "gold", "au", 200, {"data": {"f43": "-"}}, None, 2),
        (4, "bitcoin", "usd", 200, {"bitcoin": {"usd": 999.999}}, None, 2),
        (5, "bitcoin", "usd", 200, {"bitcoin": {"usd": 0}}, None, 3),
        (6, "gold", "au", 200, {"data": {}}, None, 4),
    ])
    assert texts(S.price_line(l)) == {
        (1, "2024-03-01"): "黄金 1234.56 元/克。比特币 $1,000 USD",
        (2, "2024-03-01"): "比特币 $1,000.00 USD",
        (3, "2024-03-01"): "比特币 $0.00 USD",
    }


def test_poem_layouts(spark):
    l = latest(spark, [
        (1, "poem", "all", 200, {"content": "C", "author": "A", "origin": "O"}, None, 1),
        (2, "poem", "all", 200, {"content": "C", "author": "A"}, None, 2),
        (3, "poem", "all", 200, {"content": "C", "origin": "O", "author": None}, None, 3),
        (4, "poem", "all", 200, {"content": " C "}, None, 4),
        (5, "poem", "all", 200, {"content": "  "}, None, 5),
    ])
    got = texts(S.poem_line(l))
    assert [got[(i, "2024-03-01")] for i in range(1, 5)] == ["C—— A《O》", "C—— A", "C《O》", "C"]
    assert (5, "2024-03-01") not in got


def test_coding_and_running(spark):
    l = latest(spark, [
        (1, "coding", "y", 200, {"cumulative_total": {"seconds": 7260, "text": "2 hrs 1 min"}, "data": [{"editors": [
            {"name": "A", "percent": 55.9}, {"name": "", "percent": 30}, {"name": "B", "percent": 0.4}, {"name": "C", "percent": 13.7}]}]}, None, 1),
        (2, "coding", "y", 200, {"cumulative_total": {"seconds": 45, "text": "45 secs"}}, None, 2),
        (3, "coding", "y", 200, {"cumulative_total": {"seconds": 0}}, None, 3),
        (4, "running", "p", 200, {"stats": {"period_stats": {"yesterday": {"total_distance": "bad"}, "month": {"total_distance": "12.5"}, "year": {"total_distance": 100}}}}, None, 4),
        (5, "running", "p", 200, {"stats": {"period_stats": {}}}, None, 5),
    ])
    c = texts(S.coding_line(l))
    assert c == {(1, "2024-03-01"): "花了 2 小时 1 分钟。A 55%，B 0%", (2, "2024-03-01"): "花了 45 秒", (3, "2024-03-01"): "昨天没写代码"}
    assert texts(S.running_line(l)) == {(4, "2024-03-01"): "昨天没跑；本月跑了 12.50 公里；今年跑了 100.00 公里"}


def test_tasks_cap_then_filter_and_fallbacks(spark):
    issues = [{"title": f"t{i}", "html_url": f"u{i}"} for i in range(22)]
    issues[0]["pull_request"] = {}
    issues[1]["title"] = " Dependency Dashboard "
    issues[2]["title"] = None
    rows = [
        (1, "issues", "open", 200, issues, None, 1),
        (2, "issues", "open", None, None, "boom", 2),
        (3, "issues", "open", 204, "", None, 3),
        (4, "issues", "open", 200, "[{", None, 4),
        (5, "issues", "open", 200, [], None, 5),
        (6, "weather", "x", 200, {}, None, 6),
    ]
    p = payloads(spark, rows)
    classified = FD.classify_payloads(p)
    items = S.task_items(classified).where("subject_id = 1").orderBy("pos").collect()
    assert [r.pos for r in items] == list(range(3, 21))
    assert items[0].title == "无标题"
    sec = texts(S.task_section(FD.report_keys(p), classified))
    head = "## 📋 今日任务\n\n"
    assert sec[(2, "2024-03-01")] == head + "- boom"
    assert sec[(3, "2024-03-01")] == head + "- HTTP 204"
    assert sec[(4, "2024-03-01")] == head + "- 解析失败"
    assert sec[(5, "2024-03-01")] == head + "- 没有待办任务，轻松的一天！"
    assert sec[(6, "2024-03-01")] == head + "- 任务功能未配置（需 GITHUB_TOKEN 且在项目目录下运行）"
    assert sec[(1, "2024-03-01")].startswith(head + "- [无标题](u2)\n- [t3](u3)")


def test_top_stories_scan_and_filter(spark):
    scores = [49, 50, None, "missing", 900, 60, 70, 80, 999]
    rows = [(1, "story_ids", "top", 200, list(range(101, 110)), None)]
    pid = 10
    for i, s in enumerate(scores):
        sid = 101 + i
        if s is None:
            rows.append((pid, "story", str(sid), None, None, "timeout"))
        elif s == "missing":
            rows.append((pid, "story", str(sid), 200, {"title": "x"}, None))
        else:
            rows.append((pid, "story", str(sid), 200, {"title": f"s{sid}", "url": "null" if sid == 102 else f"https://x/{sid}", "score": s}, None))
        pid += 1
    rows.append((99, "story_ids", "top", 200, [1] * 30 + [500], None, 2))
    rows.append((98, "story", "500", 200, {"title": "late", "score": 100}, None, 2))
    p = payloads(spark, rows)
    classified = FD.classify_payloads(p)
    st = S.top_stories(classified, S.latest_usable_by_feed(classified)).collect()
    assert [r.rank for r in sorted(st, key=lambda r: r.rank) if r.subject_id == 1] == [2, 5, 6, 7, 8]
    assert [r.url for r in st if r.rank == 2] == ["https://news.ycombinator.com/item?id=102"]
    sec = texts(S.story_section(FD.report_keys(p), S.top_stories(classified, S.latest_usable_by_feed(classified))))
    assert sec[(2, "2024-03-01")] == "## 🔥 Hacker News\n\n暂无热门技术资讯"


def test_trending_links(spark):
    html = ''.join(f'<a href="{h}">' for h in ["/Topics/x", "/a/b", "/a/b/c", "/a/b", "/A/b", "/c/d", "/e/f", "/g/h", "/i/j"])
    l = latest(spark, [(1, "trending", "", 200, html, None), (2, "trending", "pYTHON", 200, '<a href="/x/y">', None, 2)])
    links = sorted(S.trending_links(l).collect(), key=lambda r: (r.subject_id, r.rank))
    assert [r.name for r in links if r.subject_id == 1] == ["a/b", "A/b", "c/d", "e/f", "g/h"]
    assert {r.label for r in links} == {"All", "Python"}
    sec = texts(S.trending_section(l))
    assert sec[(2, "2024-03-01")] == "## 📊 GitHub Python Trending\n\n- [x/y](https://github.com/x/y)"


def test_bookmark_titles(spark):
    long = "题" * 51
    body = {"results": [
        {"url": "https://gist.GitHub.com/a/b/?x=1", "title": "t"},
        {"url": "https://example.com", "title": " ", "website_title": "W"},
        {"url": "  ", "title": "blank"},
        "not an object",
        {"url": "https://example.com/p", "title": long},
        {"url": "https://github.com/o/r;v=1#f", "title": "t"},
        {"url": "https://github.com/", "title": "", "website_title": "Site"},
    ]}
    l = latest(spark, [(1, "bookmarks", "y", 200, body, None)])
    items = sorted(S.bookmark_items(l).collect(), key=lambda r: r.pos)
    assert [(r.pos, r.title) for r in items] == [
        (1, "a/b"), (2, "无标题"), (5, "题" * 49 + "…"), (6, "o/r"), (7, "Site"),
    ]


def test_digest_layout_with_failed_feeds(spark):
    p = payloads(spark, [(1, "issues", "open", 200, [], None), (2, "weather", "Oslo", 500, "{}", None)])
    doc = D.build_digests(p).first().text
    assert doc == (
        "# 📅 每日简报 - 2024年03月01日 星期五\n\n2024 年已过去 16.7% (61/366)，今年还剩下 305 天，要珍惜时间哦！"
        "\n\n## 📋 今日任务\n\n- 没有待办任务，轻松的一天！\n\n## 🔥 Hacker News\n\n暂无热门技术资讯"
        "\n\n---\n✨ Have a great day! "
    )


def test_period_totals_cross_year(spark):
    runs = spark.createDataFrame(
        [
            (1, 1, dt.datetime(2024, 12, 31, 10), 0, 5.0, 100),
            (2, 1, dt.datetime(2024, 12, 31, 10), 0, 5.0, 100),
            (3, 1, dt.datetime(2025, 1, 1, 20), 480, 2.5, 100),
            (4, 1, dt.datetime(2025, 1, 2, 1), 0, -1.0, 100),
        ],
        "run_id long, subject_id long, started_at timestamp, utc_offset_min int, distance_km double, moving_s long",
    )
    keys = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (1, dt.date(2025, 1, 2))], "subject_id long, report_date date")
    got = {str(r.report_date): (r.yesterday_km, r.month_km, r.year_km) for r in A.running_period_totals(runs, keys).collect()}
    # the run at 20:00 UTC on 1 January is on 2 January at +08:00
    assert got == {"2025-01-01": (5.0, 0.0, 0.0), "2025-01-02": (0.0, 2.5, 2.5)}


def test_archive_runs_return_their_own_days_and_rerun_replaces(spark, tmp_path):
    from daytally.plans.digest import digest_table, run_daily_digest

    later = DAY + dt.timedelta(days=1)
    first = payloads(spark, [(1, "issues", "open", 200, [], None, 1, DAY)])
    second = payloads(spark, [(2, "issues", "open", 200, [], None, 1, later)])
    path = str(tmp_path / "archive")
    run_daily_digest(spark, first, path)
    got = run_daily_digest(spark, second, path).collect()
    assert [(r.subject_id, r.report_date) for r in got] == [(1, later)]
    again = run_daily_digest(spark, first, path).collect()
    assert [(r.subject_id, r.report_date) for r in again] == [(1, DAY)]
    stored = sorted((r.report_date, r.year, r.month) for r in digest_table(spark, path).read().collect())
    assert stored == [(DAY, 2024, "03"), (later, 2024, "03")]


def test_backfill_of_one_subject_keeps_the_others_of_that_day(spark, tmp_path):
    from daytally.plans.digest import digest_table, run_backfill

    one = payloads(spark, [(1, "issues", "open", 200, [], None, 1, DAY)])
    two = one.selectExpr("* except (subject_id)", "2L as subject_id").select(*one.columns)
    recipients = spark.createDataFrame(
        [(100, 1, "c1", None, True), (200, 2, "c2", None, True)],
        "recipient_id long, subject_id long, chat_id string, parse_mode string, active boolean",
    )
    out = str(tmp_path / "backfill")
    run_backfill(spark, one.unionByName(two), recipients, out)
    again = run_backfill(spark, one, recipients, out).collect()
    assert [(r.subject_id, r.recipient_id) for r in again] == [(1, 100)]
    assert sorted(r.subject_id for r in digest_table(spark, f"{out}/archive").read().collect()) == [1, 2]


def test_outages_span_report_dates(spark):
    def day(n):
        return dt.date(2024, 3, n)

    rows = [
        (1, "poem", "a", 200, {}, None, 1, day(1)),
        (2, "poem", "a", 500, None, None, 1, day(2)),
        (3, "poem", "b", None, None, "timed out", 1, day(2)),
        # nothing landed on the 5th; the 3rd and 4th are no report dates
        (4, "news", "a", 200, {}, None, 1, day(5)),
        (5, "poem", "a", 404, None, None, 1, day(6)),
        (6, "poem", "b", 200, {}, None, 1, day(6)),
        # the news feed counts from the 5th on and lands nothing later
        (7, "quote", "a", 503, None, None, 1, day(7)),
        (8, "poem", "a", 200, {}, None, 1, day(7)),
        (9, "poem", "a", 500, None, None, 2, day(7)),
    ]
    status = FD.usable_payloads(payloads(spark, rows + rows[1:3]))
    assert sorted(tuple(r) for r in FD.feed_outages(status).collect()) == [
        (1, "news", day(6), day(7), 2, 0, None, True),
        (1, "poem", day(2), day(5), 2, 2, "error", False),
        (1, "quote", day(7), day(7), 1, 1, "http_503", True),
        (2, "poem", day(7), day(7), 1, 1, "http_500", True),
    ]
