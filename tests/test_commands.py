"""Command batches: parsing, validation, first/last-write rules, sequential sign-ups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from campuslens.operators import accounts as A
from campuslens.operators import lifecycle as L
from campuslens.operators import notifications as N
from campuslens.sources.commands import parse_commands
from tests.builders import T0, command, history, incident, tables, user


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_parse_commands_required_fields(spark):
    t = tables(spark, commands=[
        command(1, "set_status", {"incident_id": "5", "status_id": 3}),
        command(2, "set_status", {"incident_id": 0, "status_id": 3}),
        command(3, "set_status", {"incident_id": 5.5, "status_id": 3}),
        command(4, "set_status", '{"incident_id": 5, "status_'),
        command(5, "report", {"actor_id": 7, "description": "   "}),
        command(6, "report", {"actor_id": 7, "description": ""}),
        command(7, "archive", {"incident_id": 5}),
        command(8, "reopen", {"incident_id": 5, "comment": 0}),
        command(8, "reopen", {"incident_id": 5, "comment": 0}),
        command(9, "reopen", {"incident_id": 5, "comment": "0"}),
        command(10, "panic", "[1, 2]"),
    ])
    out = by_seq(parse_commands(t.commands), "parsed", "valid")
    assert out == {1: (True, True), 2: (True, False), 3: (True, False), 4: (False, False),
                   5: (True, True), 6: (True, False), 7: (True, False), 8: (True, False),
                   9: (True, True), 10: (False, False)}
    reasons = {r.seq: r.reject_reason for r in parse_commands(t.commands).collect()}
    assert all((reasons[s] is None) == out[s][1] for s in out)


def test_register_users_in_feed_order(spark):
    # (email, national id) pairs (a, 1), (b, 1), (b, 2): the first and third are accepted.
    t = tables(spark, users=[user(1, email="Taken@Example.test", nid="9")], commands=[
        command(1, "sign_up", {"first_name": "A", "last_name": "B", "email": "a@x.test",
                               "national_id": "1", "role_id": 1}),
        command(2, "sign_up", {"first_name": "A", "last_name": "B", "email": "b@x.test",
                               "national_id": "1", "role_id": 1}),
        command(3, "sign_up", {"first_name": "A", "last_name": "B", "email": "b@x.test",
                               "national_id": "2", "role_id": 1}),
        command(4, "sign_up", {"first_name": "A", "last_name": "B", "email": "taken@example.test ",
                               "national_id": "3", "role_id": 1}),
        command(5, "sign_up", {"first_name": "A", "last_name": "B", "email": "c@x.test",
                               "national_id": "9", "role_id": 1}),
        command(6, "sign_up", {"first_name": "A", "last_name": "B", "email": "d@x.test",
                               "national_id": "4", "role_id": 99}),
        command(7, "sign_up", {"first_name": "A", "email": "e@x.test", "national_id": "5", "role_id": 1}),
        command(8, "sign_up", {"first_name": "A", "last_name": "B", "email": "B@X.TEST",
                               "national_id": "6", "role_id": 1}),
    ])
    out = by_seq(A.register_users(t), "accepted", "reason")
    assert out == {1: (True, None), 2: (False, "national_id_taken"), 3: (True, None),
                   4: (False, "email_taken"), 5: (False, "national_id_taken"),
                   6: (False, "unknown_role"), 7: (False, "missing_field"), 8: (False, "email_taken")}


def brute_force_signups(rows, taken_emails=(), taken_nids=()):
    """One sign-up at a time, in feed order: rows are (seq, email_key, nid_key)."""
    emails, nids, out = set(taken_emails), set(taken_nids), {}
    for seq, e, n in sorted(rows):
        if e in emails:
            out[seq] = "email_taken"
        elif n in nids:
            out[seq] = "national_id_taken"
        else:
            out[seq] = None
            emails.add(e)
            nids.add(n)
    return out


def test_register_users_matches_one_at_a_time(spark):
    import random

    rng = random.Random(7)
    rows = [(s, f"e{rng.randrange(8)}@x.test", str(rng.randrange(8))) for s in range(1, 61)]
    # Existing users hold the last email and the last national id.
    existing = [user(1, email="e7@x.test", nid="7")]
    t = tables(spark, users=existing, commands=[
        command(s, "sign_up", {"first_name": "A", "last_name": "B", "email": e, "national_id": n,
                               "role_id": 1}) for s, e, n in rows])
    got = {r.seq: r.reason for r in A.register_users(t).collect()}
    assert got == brute_force_signups(rows, {"e7@x.test"}, {"7"})


def test_register_ratings_first_valid_wins(spark):
    t = tables(spark, users=[user(10)], incidents=[incident(1), incident(2)],
               ratings=[(1, 2, 5, None, T0)], commands=[
                   command(1, "rate", {"incident_id": 1, "score": 9}),
                   command(2, "rate", {"incident_id": 1, "score": 4}),
                   command(3, "rate", {"incident_id": 1, "score": "5", "comment": "ok"}),
                   command(4, "rate", {"incident_id": 2, "score": 3}),
                   command(5, "rate", {"incident_id": 3, "score": 3}),
               ])
    out = by_seq(L.register_ratings(t), "accepted", "score")
    assert out == {1: (False, None), 2: (True, 4), 3: (False, None), 4: (False, None), 5: (False, None)}


def test_change_status_and_last_write(spark):
    t = tables(spark, users=[user(10)], incidents=[incident(1), incident(2)], commands=[
        command(1, "set_status", {"incident_id": 1, "status_id": 5, "comment": "  done \n"}),
        command(2, "set_status", {"incident_id": 1, "status_id": 3, "comment": "\t "}),
        command(3, "set_status", {"incident_id": 9, "status_id": 5}),
        command(4, "set_status", {"incident_id": 2, "status_id": 42}),
        command(5, "reopen", {"incident_id": 2, "comment": "   "}),
        command(6, "refer", {"incident_id": 2, "area_id": 2, "actor_id": 10}),
    ])
    out = by_seq(L.change_status(t), "accepted", "comment")
    assert out == {1: (True, "done"), 2: (True, None), 3: (False, None), 4: (False, None)}
    assert by_seq(L.reopen_incidents(t), "accepted", "comment") == {5: (True, "   ")}
    assert by_seq(L.refer_incidents(t), "accepted", "area_id") == {6: (True, 2)}
    changes = L.status_changes(t)
    current = {r.id: r.status_id for r in changes["incidents"].collect()}
    assert current == {1: 3, 2: 3}
    assert changes["status_history"].count() == 4
    assert changes["referrals"].count() == 1


def test_post_messages_channels(spark):
    t = tables(spark, users=[user(10)], incidents=[incident(1)], commands=[
        command(1, "message", {"incident_id": 1, "actor_id": 10, "body": "  hi  "}, channel="web"),
        command(2, "message", {"incident_id": 1, "actor_id": 10, "body": "  hi  "}, channel="mobile"),
        command(3, "message", {"incident_id": 1, "actor_id": 10, "body": " \t\n"}, channel="web"),
        command(4, "message", {"incident_id": 1, "actor_id": 10, "body": "x" * 256}, channel="mobile"),
        command(5, "message", {"incident_id": 1, "actor_id": 11, "body": "hi"}, channel="web"),
    ])
    out = by_seq(L.post_messages(t), "accepted", "body")
    assert out == {1: (True, "hi"), 2: (True, "  hi  "), 3: (False, None), 4: (False, None),
                   5: (False, None)}


def test_evidence_extensions(spark):
    t = tables(spark, incidents=[incident(1)], commands=[
        command(1, "evidence", {"incident_id": 1, "file_name": "a.PNG"}),
        command(2, "evidence", {"incident_id": 1, "file_name": "a.png.exe"}),
        command(3, "evidence", {"incident_id": 1, "file_name": "png"}),
        command(4, "evidence", {"incident_id": 2, "file_name": "b.jpg"}),
    ])
    assert by_seq(L.register_evidence(t), "accepted", "extension") == {
        1: (True, "png"), 2: (False, None), 3: (False, None), 4: (False, None)}
    names = [r.file_name for r in L.register_evidence_changes(t)["evidence"].collect()]
    again = [r.file_name for r in L.register_evidence_changes(t)["evidence"].collect()]
    assert names == again and len(names) == 1
    assert names[0].startswith("i1_") and names[0].endswith(".png") and len(names[0]) == len("i1_") + 12 + 4


def test_register_incidents_resolves_names(spark):
    t = tables(spark, users=[user(10)], locations=[(5, "Lab", "incident_site", None, Decimal("1"), Decimal("1"), 1)], commands=[
        command(1, "report", {"actor_id": 10, "description": "x", "category_name": "SECURITY",
                              "urgency_name": "nope", "location_id": 5,
                              "reported_at": "2026-06-01 10:00:00"}),
        command(2, "report", {"actor_id": 10, "description": "x", "location_id": 6}),
        command(3, "report", {"actor_id": 10, "description": "x", "reported_at": "yesterday"}),
        command(4, "report", {"actor_id": 11, "description": "x"}),
        command(5, "report", {"actor_id": 10, "description": "x", "location_id": 0}),
    ])
    out = by_seq(L.register_incidents(t), "accepted", "category_id", "urgency_id", "location_id", "created_at")
    assert out[1] == (True, 2, None, 5, dt.datetime(2026, 6, 1, 10, 0))
    assert out[2][0] is False and out[3][0] is False and out[4][0] is False
    assert out[5] == (True, None, None, None, T0 + dt.timedelta(minutes=5))


def test_account_updates_last_write_wins(spark):
    t = tables(spark, users=[user(1), user(2, token="old")], commands=[
        command(1, "set_active", {"user_id": 2, "actor_id": 1, "active": 0}),
        command(2, "set_active", {"user_id": 2, "actor_id": 2, "active": 1}),
        command(3, "set_active", {"user_id": 9, "actor_id": 1, "active": 1}),
        command(4, "profile", {"user_id": 2, "first_name": "N", "last_name": "M", "phone": "1"}),
        command(5, "profile", {"user_id": 2, "first_name": "N2", "last_name": "M2"}),
        command(6, "profile", {"user_id": 2, "first_name": "N3"}),
        command(7, "push_token", {"user_id": 2, "push_token": "t1"}),
        command(8, "push_token", {"user_id": 2, "push_token": ""}),
        command(9, "photo", {"user_id": 1, "file_name": "me.webp"}),
        command(10, "photo", {"user_id": 1, "file_name": "me.txt"}),
    ])
    assert [tuple(r) for r in A.set_user_active(t).collect()] == [(2, 0)]
    prof = A.update_profiles(t).collect()
    assert [(r.user_id, r.first_name, r.last_name, r.phone) for r in prof] == [(2, "N2", "M2", None)]
    assert [tuple(r) for r in A.set_push_tokens(t).select("user_id", "push_token").collect()] == [(2, "t1")]
    assert [tuple(r) for r in A.set_profile_photos(t).select("user_id", "extension").collect()] == [(1, "webp")]
    users = {r.id: r for r in A.set_user_active_changes(t)["users"].collect()}
    assert users[2].active == 0 and users[1].active == 1


def test_mark_read_is_idempotent(spark):
    notes = [(1, 1, "a", T0, 0), (2, 1, "b", T0, 1), (3, 2, "c", T0, 0)]
    cmds = [command(1, "mark_read", {"notification_id": 1}), command(2, "mark_read", {"notification_id": 1}),
            command(3, "mark_read", {"notification_id": 99})]
    t = tables(spark, notifications=notes, commands=cmds)
    first = sorted(tuple(r) for r in A.mark_notifications_read(t).collect())
    assert first == [(1, 1), (2, 1), (3, 0)]
    t2 = tables(spark, notifications=[tuple(r) for r in A.mark_notifications_read_changes(t)["notifications"]
                                      .collect()], commands=cmds)
    assert sorted(tuple(r) for r in A.mark_notifications_read(t2).collect()) == first


def test_recovery_code_matching(spark):
    # Codes and emails are made up for the test.
    codes = [(1, 5, "111111", T0 + dt.timedelta(minutes=15), 0, T0),
             (2, 5, "111111", T0 + dt.timedelta(minutes=20), None, T0 + dt.timedelta(minutes=5)),
             (3, 5, "222222", T0 + dt.timedelta(minutes=15), 1, T0)]
    cmds = [command(1, "redeem", {"email": "USER5@example.test ", "code": "111111"},
                    at=T0 + dt.timedelta(minutes=6)),
            command(2, "redeem", {"email": "user5@example.test", "code": "111111"},
                    at=T0 + dt.timedelta(minutes=7)),
            command(3, "redeem", {"email": "user5@example.test", "code": "111111"},
                    at=T0 + dt.timedelta(minutes=8)),
            command(4, "redeem", {"email": "user5@example.test", "code": "222222"},
                    at=T0 + dt.timedelta(minutes=1)),
            command(5, "redeem", {"email": "nobody@example.test", "code": "111111"}),
            command(6, "redeem", {"email": "user5@example.test", "code": "111111"},
                    at=T0 + dt.timedelta(minutes=20))]
    t = tables(spark, users=[user(5)], recovery_codes=codes, commands=cmds)
    out = by_seq(A.match_recovery_codes(t), "user_id", "code_id", "outcome")
    assert out == {1: (5, 2, "accepted"), 2: (5, 1, "accepted"), 3: (5, None, "invalid"),
                   4: (5, None, "invalid"), 5: (None, None, "unknown_email"), 6: (5, None, "invalid")}


def test_notifications(spark):
    t = tables(spark, users=[user(1, role=3, token="tok1"), user(2, role=4, active=0), user(10, token=""),
                             user(11, token="tok11", active=0)],
               incidents=[incident(1, reporter=11)], commands=[
        command(1, "panic", {"actor_id": 1}),
        command(2, "set_status", {"incident_id": 1, "status_id": 8}),
        command(3, "message", {"incident_id": 1, "actor_id": 11, "body": "hi"}, channel="web"),
        command(4, "message", {"incident_id": 1, "actor_id": 10, "body": "hi"}, channel="web"),
        command(5, "message", {"incident_id": 1, "actor_id": 10, "body": "hi"}, channel="mobile"),
        command(6, "report", {"actor_id": 10, "description": "d"}),
    ])
    rep = {(r.seq, r.user_id, r.event) for r in N.notify_reporters(t).collect()}
    assert rep == {(1, 1, "panic"), (2, 11, "set_status"), (4, 11, "message"), (6, 10, "report")}
    body = {r.seq: r.body for r in N.notify_reporters(t).collect()}
    assert "#1" in body[2] and body[2].endswith(": ")
    staff = {(r.seq, r.user_id) for r in N.notify_staff(t).collect()}
    assert staff == {(1, 1)}
    out = {(r.seq, r.user_id, r.audience, r.token) for r in N.push_outbox(t).collect()}
    assert out == {(1, 1, "reporter", "tok1"), (1, 1, "staff", "tok1"), (2, 11, "reporter", "tok11"),
                   (4, 11, "reporter", "tok11")}
    ids = [r.id for r in N.notifications_changes(t)["notifications"].collect()]
    assert len(ids) == len(set(ids)) == 5


def test_history_of_new_incidents(spark):
    t = tables(spark, users=[user(10)], incidents=[incident(4)],
               status_history=[history(7, 4, 1, T0)],
               commands=[command(3, "report", {"actor_id": 10, "description": "d"}),
                         command(5, "panic", {"actor_id": 10, "lat": -12.5})])
    ri = L.register_incidents_changes(t)
    rp = L.register_panic_alerts_changes(t)
    inc = {r.id: r for r in ri["incidents"].unionByName(rp["incidents"]).collect()}
    assert set(inc) == {7, 9}
    assert inc[9].is_panic == 1 and inc[9].category_id == 7 and inc[9].urgency_id == 4
    hist = ri["status_history"].unionByName(rp["status_history"]).select("id", "incident_id", "actor_id").collect()
    assert sorted(tuple(r) for r in hist) == [(10, 7, 10), (12, 9, 10)]
