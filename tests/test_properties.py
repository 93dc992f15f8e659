"""Property: a command batch gives the same outcome however the feed is split into batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from campuslens.operators import accounts as A
from campuslens.operators import lifecycle as L
from tests.builders import command, incident, tables, user

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def accepted(df) -> set[int]:
    return {r.seq for r in df.where("accepted").select("seq").collect()}


@SETTINGS
@given(feed=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 6)), min_size=1, max_size=10),
       cut=st.integers(0, 10))
def test_ratings_split_anywhere(spark, feed, cut):
    rows = [command(i + 1, "rate", {"incident_id": inc, "score": score}) for i, (inc, score) in enumerate(feed)]
    base = {"users": [user(10)], "incidents": [incident(i) for i in range(1, 4)]}
    whole = accepted(L.register_ratings(tables(spark, commands=rows, **base)))
    first_t = tables(spark, commands=rows[:cut], **base)
    first = accepted(L.register_ratings(first_t))
    new = [tuple(r) for r in L.register_ratings_changes(first_t)["ratings"]
           .select("id", "incident_id", "score", "comment", "rated_at").collect()]
    second = accepted(L.register_ratings(tables(spark, commands=rows[cut:], ratings=new, **base)))
    assert whole == first | second


@SETTINGS
@given(feed=st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "", "c"])), min_size=1, max_size=10),
       cut=st.integers(0, 10))
def test_push_tokens_split_anywhere(spark, feed, cut):
    rows = [command(i + 1, "push_token", {"user_id": u, "push_token": tok}) for i, (u, tok) in enumerate(feed)]
    users = [user(1), user(2)]

    def tokens_after(user_rows, commands):
        out = A.set_push_tokens_changes(tables(spark, users=user_rows, commands=commands))["users"]
        return [tuple(r) for r in out.collect()]

    whole = tokens_after(users, rows)
    split = tokens_after(tokens_after(users, rows[:cut]), rows[cut:])
    assert {r[0]: r[8] for r in whole} == {r[0]: r[8] for r in split}
