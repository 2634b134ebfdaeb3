"""Fail bursts and net installs on small hand-built logs with known answers."""

from tideline.plans import ads, logins, marketing, orders, sensors, traffic

LOGIN = "seq long, user_id long, ip string, event_type string, ts long"
MARKETING = "seq long, user_id long, behavior string, channel string, ts long"


def _write(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_fail_bursts_and_their_ending_success(spark, tmp_path):
    rows = [
        # user 1: fails at 100, 105 (touching at +10 is still one burst: 115), success same second
        (1, 1, None, "fail", 100), (2, 1, None, "fail", 105), (3, 1, None, "fail", 115),
        (4, 1, None, "success", 115),
        # a lone fail is not a burst; the next burst starts 11 s after its previous fail
        (5, 1, None, "fail", 200), (6, 1, None, "fail", 211), (7, 1, None, "fail", 212),
        # success more than 10 s after the last fail does not end the burst
        (8, 1, None, "success", 223),
        # user 2: upper-case FAIL and null type break nothing but count as neither
        (9, 2, None, "fail", 50), (10, 2, None, "FAIL", 51), (11, 2, None, None, 52),
        (12, 2, None, "fail", 53), (13, 2, None, "fail", None),
        # success with equal ts but lower seq comes before the last fail, so it does not count
        (14, 3, None, "success", 10), (15, 3, None, "fail", 9), (16, 3, None, "fail", 10),
        # a repeated row (same seq) is read as given
        (16, 3, None, "fail", 10),
    ]
    base = _write(spark, tmp_path, "login_log", rows, LOGIN)
    got = sorted(tuple(r) for r in logins.login_fail_burst_sessions(spark, base).collect())
    assert got == [
        (1, 1, 100, 3, 115, 3, 4, 115),
        (1, 6, 211, 7, 212, 2, None, None),
        (2, 9, 50, 12, 53, 2, None, None),
        (3, 15, 9, 16, 10, 3, None, None),
    ]


def test_net_installs_per_channel_hour(spark, tmp_path):
    h = 3_600_000
    rows = [(1, 1, "install", "a", 10), (2, 2, "install", "a", h - 1), (3, 3, "uninstall", "a", h),
            (4, 4, "download", "a", 20), (5, 5, "uninstall", None, 30), (6, 6, None, "a", 40),
            (7, 7, "install", "A", 50), (8, 8, "install", "a", None)]
    base = _write(spark, tmp_path, "marketing_log", rows, MARKETING)
    # Collected timestamps are local wall-clock times; .timestamp() gives the epoch back.
    got = sorted((r["channel"] or "", int(r["w_start"].timestamp()), int(r["w_end"].timestamp()),
                  r["installs"], r["uninstalls"], r["net_installs"])
                 for r in marketing.hourly_channel_installs(spark, base).collect())
    assert got == [("", 0, 3600, 0, 1, -1), ("A", 0, 3600, 1, 0, 1), ("a", 0, 3600, 2, 0, 2),
                   ("a", 3600, 7200, 0, 1, -1)]


AD_CLICK = "seq long, user_id long, ad_id long, province string, city string, ts long"


def test_top_ads_per_province_hour(spark, tmp_path):
    rows = [
        # 'North' spelled three ways is one province; ad 7 and ad 5 tie at two clicks
        (1, 1, 7, "North", "c", 10), (2, 2, 7, "NORTH ", "c", 20), (3, 3, 5, "north", "c", 30),
        (4, 4, 5, "North", "c", 40), (5, 5, 9, "North", "c", 50), (6, 6, 8, "North", "c", 60),
        (7, 7, 8, "North", "c", 70), (8, 8, 8, "North", "c", 3599),
        # the next hour, a missing province and a click without time
        (9, 9, 7, "North", "c", 3600), (10, 1, 4, None, "c", 100), (11, 1, 4, "North", "c", None),
    ]
    base = _write(spark, tmp_path, "ad_click_log", rows, AD_CLICK)
    got = sorted(((r["province"] or ""), int(r["w_start"].timestamp()), r["ad_id"], r["clicks"], r["rk"])
                 for r in ads.province_top_ads(spark, base).collect())
    assert got == [("", 0, 4, 1, 1), ("north", 0, 5, 2, 2), ("north", 0, 7, 2, 3), ("north", 0, 8, 3, 1),
                   ("north", 3600, 7, 1, 1)]


ORDER = "seq long, order_id long, event_type string, tx_id string, ts long"


def test_payment_delay_bands(spark, tmp_path):
    day = 86_400
    rows = [
        (1, 1, "create", None, 0), (2, 1, "pay", "t1", 900),            # exactly 15 minutes
        (3, 2, "create", None, 10), (4, 2, "pay", "t2", 911),           # just over
        (5, 3, "create", None, 20), (6, 3, "pay", "t3", 2720),          # exactly 45 minutes
        (7, 4, "create", None, 30), (8, 4, "pay", "t4", 2731),          # after the timeout
        (9, 5, "create", None, 40),                                      # never paid
        (10, 6, "pay", "t6", day + 5), (11, 6, "pay", "t6", day + 6),   # no create, pay sent twice
        (12, 7, "create", None, 500), (13, 7, "pay", "t7", 400),        # pay before create
        (14, 8, "create", None, 60), (15, 8, "PAY", "t8", 70),          # PAY does not count
        (16, 9, "create", None, None), (17, 9, "pay", "t9", 80),        # create without time
    ]
    base = _write(spark, tmp_path, "order_log", rows, ORDER)
    got = sorted((str(r["day"]), r["band"], r["orders"])
                 for r in orders.order_payment_delay_bands(spark, base).collect())
    assert got == [("1970-01-01", "15m_to_45m", 2), ("1970-01-01", "after_45m", 1),
                   ("1970-01-01", "no_create", 1), ("1970-01-01", "pay_before_create", 1),
                   ("1970-01-01", "unpaid", 2), ("1970-01-01", "within_15m", 1),
                   ("1970-01-02", "no_create", 1)]


BEHAVIOR = "seq long, user_id long, item_id long, category_id int, behavior string, ts long"


def test_category_funnel_fills_missing_categories(spark, tmp_path):
    day = 86_400
    rows = [
        (1, 1, 10, 100, "pv", 5), (1, 1, 10, 100, "pv", 5),        # a copy counts once
        (2, 2, 10, None, "pv", 6),                                  # category from item 10
        (3, 2, 10, 100, "buy", 7), (4, 2, 10, 100, "buy", 8),       # one buyer, two buys
        (5, 3, 11, None, "cart", 9),                                # item never seen with a category
        (6, 1, 10, 100, "share", 10), (7, 1, 10, 100, "pv", None),  # unknown behaviour, no time
        (8, 4, 12, 200, "fav", day + 1), (9, 4, 12, 200, "pv", day + 2),
    ]
    base = _write(spark, tmp_path, "behavior_log", rows, BEHAVIOR)
    got = sorted((r["category_id"] or 0, str(r["day"]), r["pv"], r["cart"], r["fav"], r["buy"],
                  r["pv_users"], r["buy_users"])
                 for r in traffic.category_daily_funnel(spark, base).collect())
    assert got == [(0, "1970-01-01", 0, 1, 0, 0, 0, 0), (100, "1970-01-01", 2, 0, 0, 2, 2, 1),
                   (200, "1970-01-02", 1, 0, 1, 0, 1, 0)]


SENSOR = "seq long, id string, ts long, vc int"


def test_sensor_daily_levels(spark, tmp_path):
    day = 86_400_000
    rows = [(1, "a", 0, 10), (1, "a", 0, 10), (2, "a", 1_000, -1), (3, "a", 2_000, None),
            (4, "a", 3_000, 30), (5, "a", day, -1), (6, "a", None, 99), (7, "b", 5, 0)]
    base = _write(spark, tmp_path, "sensor_reading", rows, SENSOR)
    got = sorted((r["id"], str(r["day"]), r["readings"], r["faults"], r["missing"], r["min_level"],
                  r["max_level"], r["mean_level"])
                 for r in sensors.sensor_daily_levels(spark, base).collect())
    assert got == [("a", "1970-01-01", 4, 1, 1, 10, 30, 20.0), ("a", "1970-01-02", 1, 1, 0, None, None, None),
                   ("b", "1970-01-01", 1, 0, 0, 0, 0, 0.0)]
