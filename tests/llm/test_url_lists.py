import datetime as dt
import random

from campus.llm.url_lists import filter_captures

DAY = dt.date(2024, 1, 1)


def test_lists_apply_on_the_day_of_the_fetch(spark):
    rng = random.Random(12)
    domains = ["a.example", "b.a.example", "example", "other.test"]
    entries = [(rng.choice(["spam", "malware"]), rng.choice(domains), rng.choice(["add", "remove"]),
                DAY + dt.timedelta(rng.randrange(30))) for _ in range(60)]
    entries += [(None, "a.example", "add", DAY), ("spam", None, "add", DAY), ("spam", "a.example", "add", None)]
    hosts = ["a.example", "x.b.a.example", "B.A.Example", "other.test", "clean.test", "notexample"]
    captures = [(i, f"http://{rng.choice(hosts)}/p?q={i}", dt.datetime.combine(DAY, dt.time(5)) + dt.timedelta(i % 40), "x")
                for i in range(200)]
    captures += [(900, None, dt.datetime(2024, 1, 9), "x"), (901, "not a url", dt.datetime(2024, 1, 9), "x"),
                 (902, "http://a.example/", None, "x")]
    got = filter_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, lists string"),
        spark.createDataFrame(entries, "list_name string, domain string, action string, listed_on date")).collect()
    assert len(got) == len(captures)

    def listed(name, host, day):
        """The latest change up to this day decides; a removal wins over an addition of the same day."""
        for domain in (host.lower().split(".", i)[-1] for i in range(host.count(".") + 1)):
            past = [(d, a) for n, h, a, d in entries if n == name and h == domain and d and d <= day]
            if past and max(past)[1] == "add":
                return True
        return False

    for r in got:
        if r.page_id >= 900:
            assert (r.blocked, r.lists) == (False, "")
        else:
            host, day = r.url.split("/")[2], r.fetched_at.date()
            want = ",".join(n for n in ("malware", "spam") if listed(n, host, day))
            assert (r.lists, r.blocked) == (want, bool(want))


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.example/", dt.datetime(2024, 1, 9))],
                                     "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "list_name string, domain string, action string, listed_on date")
    assert [r.blocked for r in filter_captures(captures, entries).collect()] == [False]
    assert filter_captures(captures.limit(0), entries).count() == 0
