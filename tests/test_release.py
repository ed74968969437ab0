"""Released plays against the same rule in plain Python, on made-up plays."""

import random
from collections import Counter
from eventlake.plans.release import FIELDS, shareable_listens


def expected(plays, least):
    """Gender and zip prefix of every play, and the digits released; None if withheld."""
    areas = {}
    for n in range(5, -1, -1):
        groups = {}
        for i, (user, gender, code) in enumerate(plays):
            if i not in areas:
                groups.setdefault((gender, (code or "")[:n]), []).append((i, user))
        for (_, area), rows in groups.items():
            if len({u for _, u in rows}) >= least:
                areas |= {i: (area, n) for i, _ in rows}
    return [areas.get(i, (None, None)) for i in range(len(plays))]


def test_release_equals_plain_python(spark):
    rng = random.Random(5)
    home = {u: (rng.choice(["F", "F", "F", "M", None]), rng.choice(["12345", "12344", "12999", "1", "70000", "80000", None]))
            for u in range(60)} | {99: ("X", "12345")}
    plays = [(u, *home[u]) for u in rng.choices(list(home), k=300) + [99]]
    rows = [(u, "2026-03-01", g, z, "paid", "a", f"s{i}", 1.0, "Ann") for i, (u, g, z) in enumerate(plays)]
    rows += [(None, "2026-03-01", "F", "12345", "paid", "a", "s", 1.0, "Ann"), (1, None, "F", "1", "paid", "a", "s", 1.0, "Ann")]
    listens = spark.createDataFrame(rows, "userId long, date string, gender string, zip string, level string, "
                                          "artist string, song string, duration double, firstName string")
    released, report = shareable_listens(listens, "made-up key")
    want = expected(plays, 5)
    got = released.collect()
    assert released.columns == FIELDS
    assert {(r["song"], r["gender"], r["area"]) for r in got} == {
        (f"s{i}", plays[i][1], area) for i, (area, n) in enumerate(want) if n is not None}
    assert {r["digits"]: r["plays"] for r in report.collect()} == Counter(n for _, n in want)
    # One listener text per user, the same with the same key only.
    names = {(plays[int(r["song"][1:])][0], r["listener"]) for r in got}
    assert len(names) == len({u for u, _ in names}) == len({x for _, x in names})
    again = {r["listener"] for r in shareable_listens(listens, "made-up key")[0].collect()}
    other = {r["listener"] for r in shareable_listens(listens, "another key")[0].collect()}
    assert again == {x for _, x in names} and not again & other
