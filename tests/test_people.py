"""People told apart by email, phone and name.  All rows are made up for the tests."""

import random

from tillroll.operators import people

SCHEMA = "row_id bigint, Customer_ID string, Name string, Email string, Phone string"


def by_hand(rows):
    """Smallest row id of each group, by joining groups row by row."""
    root = {r[0]: r[0] for r in rows}
    seen = {}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, customer, name, email, phone in rows:
        keys = [("email", email.lower())] if email not in (None, "-", "?") else []
        keys += [("phone", phone)] if phone is not None else []
        keys += [("name", customer, name.lower())] if customer is not None and name not in (None, "-", "?") else []
        for key in keys:
            a, b = sorted((top(i), top(seen.setdefault(key, i))))
            root[b] = a
    return {r[0]: (r[1], top(r[0])) for r in rows}


def check(spark, rows):
    out = people.people_behind_purchases(spark.createDataFrame(rows, SCHEMA))
    assert {r.row_id: (r.customer_id, r.person_id) for r in out.collect()} == by_hand(rows)
    return out


def test_chains_placeholders_and_reports(spark):
    rows = [
        (1, "10", "Ada", "a@example.com", "1"),
        (2, "10", "Bo", "A@example.com", "2"),
        (3, "11", "Cy", "c@example.com", "2"),
        (4, "10", "-", "-", "4"),
        (5, "10", "-", "-", "5"),
        (6, "12", "ada", "?", "6"),
        (7, "12", "ADA", None, None),
        (8, None, "Ada", None, None),
        (9, None, None, None, None),
    ]
    out = check(spark, rows)
    assert [r.person_id for r in out.orderBy("row_id").collect()] == [1, 1, 1, 4, 5, 6, 6, 8, 9]
    assert [tuple(r) for r in people.shared_ids(out).collect()] == [("10", 3)]
    assert [tuple(r) for r in people.people_with_several_ids(out).collect()] == [(1, 2)]


def test_long_chain_and_random_matches(spark):
    """A chain of 60 purchases, each with the next one's email or phone, in any order; and purchases that match at random."""
    ids = random.Random(3).sample(range(1, 61), 60)
    chain = [(i, f"c{i}", f"n{i}", f"e{(n + 1) // 2}", f"p{n // 2}") for n, i in enumerate(ids)]
    draw = random.Random(5)
    pick = lambda kind, n: draw.choice([None, "-", *[f"{kind}{draw.randrange(n)}"] * 8])
    mixed = [(i, pick("g", 9), pick("m", 99), pick("f", 150), pick("q", 150)) for i in range(61, 201)]
    check(spark, chain + mixed)


def test_no_purchases(spark):
    assert people.people_behind_purchases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_shared_identities_are_linked(spark, monkeypatch):
    """Emails, phones and names that one purchase alone has never reach the search for groups."""
    sizes = []
    search = people.connected_groups
    monkeypatch.setattr(people, "connected_groups", lambda links: sizes.append(links.filter("a != b").count()) or search(links))
    check(spark, [(i, f"c{i}", f"n{i}", f"e{i // 2 if i < 4 else i}", f"p{i}") for i in range(1, 51)])
    assert sizes == [1]
