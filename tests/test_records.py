"""Parsers and jobs over small hand-built lines of each delimited feed."""

import datetime as dt

from batchlens.operators import fleet, medals, ratings, weblogs
from batchlens.sources.lines import lines_from_rows


def lines(spark, *texts, file="f"):
    return lines_from_rows(spark, [(file, i, t) for i, t in enumerate(texts)])


def test_medals_are_summed_and_ties_rank_by_country(spark):
    # Countries with made-up names and the stored totals of their lines; code-point order puts capitals first.
    totals = {"delta": [6], "Carmine": [1, 2, 3], "Öland": [0, 8], "Bell": [2] * 3, "Azur": [0]}
    rows = [f"P{i},{country},1999,Archery,0,0,{n},{n}" for country, stored in totals.items() for i, n in enumerate(stored)]
    ranking = medals.medals_per_country(medals.valid_medals(medals.parse_medals(lines(spark, *reversed(rows)))))
    assert [(r.rank, r.country, r.medals) for r in ranking.orderBy("rank").collect()] == [
        (1, "Öland", 8), (2, "Bell", 6), (3, "Carmine", 6), (4, "delta", 6), (5, "Azur", 0)]


def test_medal_lines_that_are_invalid(spark):
    df = lines(spark, "Athlete,Country,Year,Sport,Gold Medals,Silver Medals,Bronze Medals,Total Medals",
               "  ", "A,B,2000,S,1,0,0", '"Doe, Jane",X,2000,S,1,0,0,1', "A, Y,2000,S,1,,0,1",
               "A, Y,2000,S,1,0,0,5", "A,Y,2000,S,+1,0,0,1")
    parsed = {r.line_pos: r.reason for r in medals.parse_medals(df).collect()}
    assert 0 not in parsed
    assert parsed == {1: "field_count", 2: "field_count", 3: "field_count", 4: "bad_integer", 5: None,
                      6: "bad_integer"}
    table = medals.country_medal_table(medals.valid_medals(medals.parse_medals(df))).first()
    assert (table.country, table.total, table.mismatched) == (" Y", 5, 1)


def test_services_follow_each_other_by_the_days_that_an_interval_lasts(spark):
    # Interval and daily use of made-up vehicles; days left over are dropped.
    plans = {3: (45, 2), 4: (7, 7), 5: (900, 1), 6: (20, 0)}
    vehicles = lines(spark, *[f"{i},V{i},S,{interval}" for i, (interval, _) in plans.items()])
    usage = lines(spark, *[f"{i},{rate},12345,2028-02-28" for i, (_, rate) in plans.items()], "99,1,1,2028-02-28")
    joined = fleet.vehicle_usage_join(fleet.valid(fleet.parse_vehicles(vehicles), fleet.VEHICLE_COLUMNS),
                                      fleet.valid(fleet.parse_usage(usage), fleet.USAGE_COLUMNS))
    found = {r.vehicle_id: r.forecast for r in fleet.service_forecast(joined).collect()}
    start = dt.date(2028, 2, 28)
    for vehicle, days in {3: 22, 4: 1, 5: 900}.items():
        assert found.pop(vehicle) == [start + dt.timedelta(days * i) for i in range(1, 6)]
    assert found == {6: None}


def test_fleet_lines_that_are_invalid(spark):
    # These lines are malformed on purpose, but for the first of each kind.
    vehicles = fleet.parse_vehicles(lines(spark, "1,a,b,5", "2,a,b,n/a", " 3,a,b,5", "4,a,b")).collect()
    usage = fleet.parse_usage(lines(spark, "1,2,3,2027-1-9", "1,2,3,2027-02-30", "1,2,3,", "1,x,3,2027-01-09")).collect()
    assert [r.line_pos for r in vehicles if r.reason is None] == [r.line_pos for r in usage if r.reason is None] == [0]
    assert usage[0].capture_date == dt.date(2027, 1, 9)


def test_current_vehicle_is_the_last_registration(spark):
    df = lines_from_rows(spark, [("b.csv", 0, "5,New,S,200"), ("a.csv", 9, "5,Old,S,100"),
                                 ("a.csv", 2, "5,Older,S,50"), ("b.csv", 1, "6,x,y,0")])
    cur = {r.vehicle_id: r.name for r in fleet.current_vehicles(
        fleet.valid(fleet.parse_vehicles(df), fleet.VEHICLE_COLUMNS)).collect()}
    assert cur == {5: "New", 6: "x"}


def test_rating_validation_reasons(spark):
    # Most of these lines are deliberately malformed.
    df = lines(spark, "1::101::5::1750000000", "0::1::1::1", "6041::1::1::1", "1::3953::1::1", "1::1::6::1",
               "1::1::4.5::1", "1::1::NaN::1", "1::1::1", "", "1 :: 1::1::1", "6040::3952::1::-5",
               "1::1::::1", "1::1::1::99999999999999999999")
    got = [r.reason for r in ratings.parse_ratings(df).orderBy("line_pos").collect()]
    assert got == [None, "user_out_of_range", "user_out_of_range", "movie_out_of_range", "rating_out_of_range",
                   "malformed", "malformed", "malformed", "malformed", "malformed", None, "malformed", "malformed"]


def test_movie_titles_and_genres(spark):
    df = lines(spark, "1::Q (2020) extra (1950)::Musical|Children's", "2::No Year::Drama|Drama",
               "3::Film (1968) (1999)::Sci-Fi", "4::Hero (2001)::Superhero", "5::Café & Co. (2001)::Film-Noir",
               "6::x (99999999999)::War")
    got = {r.movie_id: (r.title, r.year, r.genres, r.reason) for r in ratings.parse_movies(df).collect()}
    assert got[1] == ("Q (2020) extra", 1950, ["Children", "Musical"], None)
    assert got[2] == ("No Year", None, ["Drama"], None)
    assert got[3] == ("Film (1968)", 1999, ["SciFi"], None)
    assert got[4][3] == "unknown_genre"
    assert got[5] == ("Café & Co.", 2001, ["FilmNoir"], None)
    assert got[6][:2] == ("x", None)


def test_five_star_share_of_genres(spark):
    movies = ratings.parse_movies(lines(spark, "1::A (2001)::Drama|War", "2::B (2002)::War", "3::C (2003)::Comedy"))
    scores = ratings.parse_ratings(lines(spark, "1::1::5::1", "2::1::4::1", "1::2::5::1", "1::2::5::1", "1::3::2::1", "1::9::5::1"))
    found = ratings.genre_five_star_share(ratings.valid(scores, ratings.RATING_COLUMNS), movies.where("reason IS NULL"))
    assert {r.genre: (r.ratings, r.five_stars, r.share) for r in found.collect()} == {
        "Drama": (2, 1, 0.5), "War": (4, 3, 0.75), "Comedy": (1, 0, 0.0)}


def test_viewer_codes(spark):
    # Viewer profiles made up for the test.
    df = lines(spark, "7::F::25::12::02139", "8::M::30::1::1", "9::M::1::21::1", "10::X::1::1::1",
               "11::M::56::0::12345-6789")
    got = {r.user_id: (r.gender, r.age, r.occupation, r.zip, r.reason) for r in ratings.parse_viewers(df).collect()}
    assert got[7] == ("F", "25-34", "programmer", "02139", None)
    assert got[8][4] == "unknown_age"
    assert got[9][4] == "unknown_occupation"
    assert got[10][4] == "unknown_gender"
    assert got[11] == ("M", "56+", "other or not specified", "12345-6789", None)


def test_rating_rankings(spark):
    df = lines(spark, "1::10::5::100", "1::11::5::101", "2::10::5::102", "2::10::3::103", "3::12::4::104",
               "1::10::5::100")
    valid = ratings.valid(ratings.parse_ratings(df), ratings.RATING_COLUMNS)
    assert [(r.user_id, r.ratings, r.rank) for r in ratings.ratings_per_user(valid).orderBy("rank").collect()] == \
        [(1, 3, 1), (2, 2, 2), (3, 1, 3)]
    assert [(r.movie_id, r.ratings) for r in ratings.most_rated_movie(valid).collect()] == [(10, 4)]
    assert [(r.movie_id, r.five_stars) for r in ratings.five_star_counts(valid).orderBy("rank").collect()] == \
        [(10, 3), (11, 1)]
    fav = {r.user_id: (r.movie_id, r.rating) for r in ratings.favourite_movie(valid).collect()}
    assert fav == {1: (10, 5), 2: (10, 5), 3: (12, 4)}
    latest = {(r.user_id, r.movie_id): r.rating for r in ratings.latest_ratings(valid).collect()}
    assert latest[(2, 10)] == 3
    assert ratings.dedup_ratings(valid).count() == 5


def request(ip, user, path, size, status=200, time="01/Mar/2026:10:00:00 +0000", end=""):
    """A log line with made-up content."""
    return f'{ip} - {user} [{time}] "GET {path} HTTP/1.1" {status} {size} "-" "agent"{end}'


def test_log_traffic_pools_unmatched_and_anonymous_lines(spark):
    texts = [request("192.0.2.2", "bob", "/x", 3_000_000_000, 500), request("192.0.2.2", "bob", "/x", 7, end=" 0.25 more"),
             request("192.0.2.2", '"bob"', "/x", 1), request("192.0.2.2", "bob", "/y", "12-3"), request("192.0.2.1", "-", "/", "-", 404),
             request("192.0.2.1", '"-"', "/", 100), "garbage", "", request("2001:db8::1", "bob", "/x", 1)]
    df = lines(spark, *texts).union(lines(spark, texts[0]))
    traffic = weblogs.log_traffic(weblogs.traffic_key(weblogs.parse_access_log(df)))
    assert {(r.ip, r.user, r.request and r.request.split()[1]): (r.requests, r.bytes) for r in traffic.collect()} == {
        ("192.0.2.2", "bob", "/x"): (2, 3_000_000_007), ("192.0.2.2", '"bob"', "/x"): (1, 1), ("192.0.2.2", "bob", "/y"): (1, None),
        ("192.0.2.1", "-", "/"): (1, 0), (None, None, None): (4, 100)}
    assert weblogs.error_request_count(weblogs.parse_access_log(df)).first().errors == 2
    assert "(null,null,null)\tbytes=100\tn=4" in {r.report for r in weblogs.report_lines(traffic).collect()}


def test_log_times_are_instants(spark):
    times = {"09/Mar/2026:23:05:40 -0300": dt.datetime(2026, 3, 10, 2, 5, 40), "30/Feb/2026:01:00:00 +0000": None}
    parsed = weblogs.parse_access_log(lines(spark, *[request("192.0.2.1", "-", "/", 1, time=t) for t in times]))
    assert [(r.time, r.event_time) for r in parsed.orderBy("line_pos").collect()] == list(times.items())


def test_errors_beside_the_last_request_that_worked(spark):
    def at(second, minute=0, hour=10):
        return f"01/Mar/2026:{hour}:{minute:02}:{second:02} +0000"

    texts = [request("192.0.2.1", "-", "/first", 1, 404, at(0)), request("192.0.2.1", "-", "/a", 1, 200, at(5)),
             request("192.0.2.1", "-", "/same-second", 1, 500, at(5)), request("192.0.2.1", "-", "/again", 1, 500, at(9)),
             request("192.0.2.1", "-", "/much-later", 1, 400, at(1, hour=23)), request("192.0.2.2", "-", "/other", 1, 403, at(30)),
             request("192.0.2.1", "-", "/b", 1, 301, at(59)), request("192.0.2.1", "-", "/next-minute", 1, 404, at(0, minute=1))]
    found = weblogs.errors_in_context(weblogs.parse_access_log(lines(spark, *texts).union(lines(spark, *texts)))).collect()
    assert sorted((r.request.split()[1], r.good_request and r.good_request.split()[1]) for r in found) == [
        ("/again", "/a"), ("/first", None), ("/much-later", "/b"), ("/next-minute", "/b"), ("/other", None), ("/same-second", "/a")]


def test_only_copies_of_a_failed_request_count_once(spark):
    # Made-up requests of one client in one second, some without a position in their file.
    rows = [("f", at, request("192.0.2.1", "-", path, 1, status)) for at, path, status in [
        (None, "/x", 404), (None, "/x", 404), (None, "/x", 500), (None, "/y", 404), (7, "/ok", 200), (7, "/ok", 200), (8, "/z", 404), (8, "/z", 404)]]
    found = weblogs.errors_in_context(weblogs.parse_access_log(spark.createDataFrame(rows, "file_name string, line_pos long, line string"))).collect()
    assert sorted((r.request.split()[1], r.status, r.good_request and r.good_request.split()[1]) for r in found) == [
        ("/x", 404, None), ("/x", 500, None), ("/y", 404, None), ("/z", 404, "/ok")]


def test_requests_are_moved_once_to_find_errors_and_what_worked(spark):
    found = weblogs.errors_in_context(weblogs.parse_access_log(lines(spark, request("192.0.2.1", "-", "/", 1, 404), request("192.0.2.1", "-", "/", 1))))
    assert len(found.collect()) == 1
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_a_log_line_is_parsed_once_however_many_fields_are_filtered(spark):
    requests = weblogs.timed(weblogs.parse_access_log(lines(spark, request("192.0.2.1", "-", "/", 1)))).where("status >= 400 AND ip IS NOT NULL")
    plan = requests.select("ip", "event_time", "status")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1 and plan.count("gettimestamp(") == 1


def test_incremental_merges_equal_one_pass(spark, test_data_dir):
    import os
    from batchlens.plans import fleet as fleet_plans, movies as movie_plans
    from tests.oracle import rows_of_spark
    d = os.path.join(test_data_dir, "sf0.01")
    rated = movie_plans.valid_ratings(spark, d)
    files = sorted(r.file_name for r in rated.select("file_name").distinct().collect())
    cut = files[len(files) // 2]
    first, second = rated.where(f"file_name < '{cut}'"), rated.where(f"file_name >= '{cut}'")
    empty = spark.createDataFrame([], "user_id int, movie_id int, rating int, rated_at bigint")
    merged = ratings.merge_ratings(ratings.merge_ratings(empty, first), second)
    assert rows_of_spark(merged) == rows_of_spark(ratings.latest_ratings(rated))

    reg = fleet_plans.valid_vehicles(spark, d)
    half = reg.where("line_pos < 75"), reg.where("line_pos >= 75")
    empty_v = spark.createDataFrame([], "vehicle_id bigint, name string, state string, service_interval int")
    merged_v = fleet.merge_vehicles(fleet.merge_vehicles(empty_v, half[0]), half[1])
    assert rows_of_spark(merged_v) == rows_of_spark(fleet.current_vehicles(reg))


def test_log_parse_with_trailing_return_and_embedded_newline(spark):
    text = request("192.0.2.9", "eve", "/", 209)
    df = lines(spark, text + "\r", text + " tail\nnext", "x\n" + text)
    got = {r.line_pos: (r.matched, r.agent, r.bytes) for r in weblogs.parse_access_log(df).collect()}
    assert got[0] == (True, "agent", 209)
    assert got[1] == (True, "agent", 209)
    assert got[2] == (False, None, None)


def test_bad_line_policies(spark):
    import pytest
    from batchlens.operators.validation import apply_policy
    parsed = ratings.parse_ratings(lines(spark, "1::1::5::1", "1::1::9::1", "x"))
    cols = ratings.RATING_COLUMNS
    assert apply_policy(parsed, cols, "drop").count() == 1
    flagged = {r.line_pos: r.reason for r in apply_policy(parsed, cols, "flag").collect()}
    assert flagged == {0: None, 1: "rating_out_of_range", 2: "malformed"}
    with pytest.raises(Exception, match="rating_out_of_range|malformed"):
        apply_policy(parsed, cols, "fail").select("user_id").collect()
    assert apply_policy(ratings.parse_ratings(lines(spark, "1::1::5::1")), cols, "fail").count() == 1
    with pytest.raises(ValueError):
        apply_policy(parsed, cols, "ignore")


def test_forecast_with_huge_interval_does_not_fail(spark):
    vehicles = fleet.valid(fleet.parse_vehicles(lines(spark, "1,a,b,2000000000", "2,a,b,-10")), fleet.VEHICLE_COLUMNS)
    usage = fleet.valid(fleet.parse_usage(lines(spark, "1,1,0,2025-01-01", "2,3,0,2025-01-10")), fleet.USAGE_COLUMNS)
    forecast = fleet.service_forecast(fleet.vehicle_usage_join(vehicles, usage))
    out = {r.vehicle_id: r.forecast for r in forecast.where("vehicle_id = 2").collect()}
    assert out[2] == [dt.date(2025, 1, 7), dt.date(2025, 1, 4), dt.date(2025, 1, 1), dt.date(2024, 12, 29),
                      dt.date(2024, 12, 26)]
    # Dates far beyond year 9999 are kept by Spark; offsets beyond the int range become null.
    huge = forecast.where("vehicle_id = 1").selectExpr(
        "year(forecast[0]) > 9999 AS far", "forecast[1] IS NULL AS second_null",
        "forecast[4] IS NULL AS last_null").first()
    assert tuple(huge) == (True, True, True)


def test_quarantine_folder_holds_rejected_lines_with_reasons(spark, tmp_path):
    import pytest
    from batchlens.sources.sinks import read_rejected, read_valid, write_checked
    parsed = ratings.parse_ratings(lines(spark, "1::1::5::1", "1::1::9::1", "x", "2::3::4::5"))
    out = str(tmp_path / "ratings")
    write_checked(parsed, out, ratings.RATING_COLUMNS)
    valid = sorted((r.user_id, r.movie_id) for r in read_valid(spark, out, ratings.RATING_COLUMNS).collect())
    assert valid == [(1, 1), (2, 3)]
    rejected = sorted((r.line_pos, r.line, r.reason) for r in read_rejected(spark, out).collect())
    assert rejected == [(1, "1::1::9::1", "rating_out_of_range"), (2, "x", "malformed")]
    with pytest.raises(Exception):
        write_checked(parsed, out, ratings.RATING_COLUMNS)
