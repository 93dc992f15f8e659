"""Validated batches of account commands: sign-ups, activation, profiles, photos,
push tokens, read receipts, and the audit of password-recovery attempts.

"Last write wins" rules use ``max_by`` over ``seq`` per user, an aggregate that
Spark combines map-side, instead of a window that would sort every command of
a busy user in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.functions.text import image_extension, loose, stored_file_name
from campuslens.operators.lifecycle import _decide, _flag_known, _with_new_ids, commands_of
from campuslens.plans.shaping import cut_lineage
from campuslens.sources.commands import duck_commands_sql
from campuslens.sources.tables import Tables, per_bundle


def _latest_per_user(df: DataFrame, fields: list[str]) -> DataFrame:
    """Per ``user_id``, the ``fields`` of its command with the highest ``seq``."""
    return (df.groupBy("user_id")
            .agg(F.max_by(F.struct(*fields), "seq").alias("_w"))
            .select("user_id", *[F.col(f"_w.{f}").alias(f) for f in fields]))


def _known_users(t: Tables, df: DataFrame) -> DataFrame:
    return df.join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")


# ---------------------------------------------------------------- sign-ups

@per_bundle
def register_users(t: Tables) -> DataFrame:
    """Decide sign-ups in feed order: ``seq, accepted, reason``.

    Reasons, in order: ``missing_field``, ``unknown_role``, ``email_taken``,
    ``national_id_taken``.  Emails and national ids compare ignoring case,
    accents and trailing spaces, against existing users and earlier accepted
    sign-ups.  A rejected sign-up never blocks a later one.

    The sequential rule is solved in rounds: a pending sign-up that comes
    first among pending ones on both its email and its national id is
    accepted; pending sign-ups sharing a key with a newly accepted earlier
    one are rejected.  Each round settles at least the earliest pending
    sign-up, and usually all of them within two or three rounds.  Rounds work
    on per-key minimums (aggregates), and each round's state is checkpointed
    so lineage stays short.
    """
    c = commands_of(t, "sign_up")
    c = _flag_known(c, "role_id", t.dim("role").select("id"), "_role_ok")
    c = c.withColumn("_ek", loose(F.col("email"))).withColumn("_nk", loose(F.col("national_id")))
    existing_e = t.users.select(loose(F.col("email")).alias("_ek")).distinct().withColumn("_e_used", F.lit(True))
    existing_n = t.users.select(loose(F.col("national_id")).alias("_nk")).distinct() \
        .withColumn("_n_used", F.lit(True))
    c = (c.join(existing_e, "_ek", "left").join(existing_n, "_nk", "left")
         .withColumn("_e_used", F.coalesce("_e_used", F.lit(False)))
         .withColumn("_n_used", F.coalesce("_n_used", F.lit(False))))
    c = c.withColumn("reason", F.when(~F.col("valid"), F.lit("missing_field"))
                     .when(~F.col("_role_ok"), F.lit("unknown_role"))
                     .when(F.col("_e_used"), F.lit("email_taken")))
    decided = c.where(F.col("reason").isNotNull()).select("seq", F.lit(False).alias("accepted"), "reason")
    open_rows = c.where(F.col("reason").isNull())
    pending = cut_lineage(open_rows.where(~F.col("_n_used")).select("seq", "_ek", "_nk"))
    accepted_parts: list[DataFrame] = []
    # A national id held by an existing user rejects the sign-up, but its reason
    # still names the email when an earlier accepted sign-up took that first.
    rejected_parts: list[DataFrame] = [open_rows.where(F.col("_n_used")).select("seq", "_ek")]
    while not pending.isEmpty():
        first_e = pending.groupBy("_ek").agg(F.min("seq").alias("_fe"))
        first_n = pending.groupBy("_nk").agg(F.min("seq").alias("_fn"))
        ranked = pending.join(first_e, "_ek").join(first_n, "_nk")
        winners = ranked.where((F.col("seq") == F.col("_fe")) & (F.col("seq") == F.col("_fn"))) \
            .select("seq", "_ek", "_nk")
        accepted_parts.append(winners)
        # A pending sign-up sharing a key with a winner comes after it (the winner
        # was first on that key), so it loses; the rest stay pending.
        we = winners.groupBy("_ek").agg(F.min("seq").alias("_we"))
        wn = winners.groupBy("_nk").agg(F.min("seq").alias("_wn"))
        rest = (pending.join(winners.select("seq"), "seq", "left_anti")
                .join(we, "_ek", "left").join(wn, "_nk", "left"))
        lost = F.col("_we").isNotNull() | F.col("_wn").isNotNull()
        rejected_parts.append(rest.where(lost).select("seq", "_ek"))
        # Only the pending set is materialised; each round's winners and losers
        # derive from the previous, already materialised, pending set.
        pending = cut_lineage(rest.where(~lost).select("seq", "_ek", "_nk"))
    out = decided
    accepted = reduce(DataFrame.unionByName, accepted_parts,
                      c.select("seq", "_ek", "_nk").where(F.lit(False)))
    out = out.unionByName(accepted.select("seq", F.lit(True).alias("accepted"),
                                          F.lit(None).cast("string").alias("reason")))
    if rejected_parts:
        # The reason names the email when any earlier accepted sign-up (from any
        # round) holds it, and the national id otherwise.
        first_email = accepted.groupBy("_ek").agg(F.min("seq").alias("_fe"))
        lost = reduce(DataFrame.unionByName, rejected_parts).join(first_email, "_ek", "left")
        out = out.unionByName(lost.select(
            "seq", F.lit(False).alias("accepted"),
            F.when(F.col("_fe") < F.col("seq"), F.lit("email_taken"))
            .otherwise(F.lit("national_id_taken")).alias("reason")))
    return out


def register_users_changes(t: Tables) -> dict[str, DataFrame]:
    """New active ``users`` rows for accepted sign-ups."""
    ok = register_users(t).where("accepted").select("seq")
    c = commands_of(t, "sign_up").join(ok, "seq", "left_semi")
    rows = c.select("seq", "first_name", "last_name", "email", "national_id", "phone", "role_id",
                    F.lit(None).cast("string").alias("photo"), F.lit(None).cast("string").alias("push_token"),
                    F.lit(None).cast("string").alias("emergency_name"),
                    F.lit(None).cast("string").alias("emergency_phone"), F.lit(1).alias("active"),
                    F.col("at").alias("created_at"), F.col("at").alias("updated_at"))
    return {"users": _with_new_ids(rows, t.users).drop("seq")}


# ---------------------------------------------------------------- activation and profiles

@per_bundle
def set_user_active_commands(t: Tables) -> DataFrame:
    """Activation commands with ``accepted`` and ``reason``; nobody may change their own account."""
    c = commands_of(t, "set_active")
    return _decide(c, [(F.col("actor_id") != F.col("user_id"), "own_account")])


def set_user_active(t: Tables) -> DataFrame:
    """New active flags: ``user_id, active`` per known user with a valid command (last wins)."""
    ok = set_user_active_commands(t).where("accepted").withColumn("active", F.col("active").try_cast("int"))
    return _latest_per_user(_known_users(t, ok), ["active", "at"]).select("user_id", "active")


def _rewrite_users(t: Tables, changes: DataFrame, fields: list[str]) -> DataFrame:
    """The users table with ``fields`` replaced for users in ``changes`` (``user_id``, fields, ``at``)."""
    ch = changes.select(F.col("user_id").alias("id"), *[F.col(f).alias(f"_new_{f}") for f in fields],
                        F.col("at").alias("_new_at"), F.lit(True).alias("_hit"))
    u = t.users.join(ch, "id", "left")
    for f in fields:
        u = u.withColumn(f, F.when(F.col("_hit"), F.col(f"_new_{f}")).otherwise(F.col(f)))
    u = u.withColumn("updated_at", F.when(F.col("_hit"), F.greatest(F.col("updated_at"), F.col("_new_at")))
                     .otherwise(F.col("updated_at")))
    return u.select(*t.users.columns)


def set_user_active_changes(t: Tables) -> dict[str, DataFrame]:
    ok = set_user_active_commands(t).where("accepted").withColumn("active", F.col("active").try_cast("int"))
    latest = _latest_per_user(_known_users(t, ok), ["active", "at"])
    return {"users": _rewrite_users(t, latest, ["active"])}


PROFILE_FIELDS = ["first_name", "last_name", "phone", "emergency_name", "emergency_phone"]


@per_bundle
def update_profiles_commands(t: Tables) -> DataFrame:
    """Profile commands with ``accepted``; both names are required."""
    return _decide(commands_of(t, "profile"), [])


def update_profiles(t: Tables) -> DataFrame:
    """New profile values per known user (last accepted command wins; omitted fields become NULL)."""
    ok = update_profiles_commands(t).where("accepted")
    return _latest_per_user(_known_users(t, ok), PROFILE_FIELDS + ["at"]).select("user_id", *PROFILE_FIELDS)


def update_profiles_changes(t: Tables) -> dict[str, DataFrame]:
    ok = update_profiles_commands(t).where("accepted")
    latest = _latest_per_user(_known_users(t, ok), PROFILE_FIELDS + ["at"])
    return {"users": _rewrite_users(t, latest, PROFILE_FIELDS)}


@per_bundle
def set_profile_photos_commands(t: Tables) -> DataFrame:
    """Photo uploads with ``accepted`` and ``reason``; only images are accepted."""
    c = commands_of(t, "photo").withColumn("extension", image_extension(F.col("file_name")))
    return _decide(c, [(F.col("extension").isNotNull(), "not_an_image")])


def set_profile_photos(t: Tables) -> DataFrame:
    """New photo extension per known user: ``user_id, extension`` (last accepted upload wins)."""
    ok = set_profile_photos_commands(t).where("accepted")
    return _latest_per_user(_known_users(t, ok), ["extension", "seq", "at"]) \
        .select("user_id", "extension", F.col("seq").alias("_seq"), "at")


def set_profile_photos_changes(t: Tables) -> dict[str, DataFrame]:
    """Users with their new stored photo names (``u<user>_<12 hex>.<ext>``)."""
    latest = set_profile_photos(t).withColumn(
        "photo", stored_file_name("u", F.col("user_id"), F.col("_seq"), F.col("extension")))
    return {"users": _rewrite_users(t, latest, ["photo"])}


@per_bundle
def set_push_tokens_commands(t: Tables) -> DataFrame:
    """Token commands with ``accepted`` and ``reason``."""
    return _decide(commands_of(t, "push_token"), [])


def set_push_tokens(t: Tables) -> DataFrame:
    """Latest push token per known user: ``user_id, push_token`` (not trimmed)."""
    ok = set_push_tokens_commands(t).where("accepted")
    return _latest_per_user(_known_users(t, ok), ["push_token", "at"])


def set_push_tokens_changes(t: Tables) -> dict[str, DataFrame]:
    return {"users": _rewrite_users(t, set_push_tokens(t), ["push_token"])}


@per_bundle
def mark_notifications_read_commands(t: Tables) -> DataFrame:
    """Read receipts with ``accepted`` and ``reason``."""
    return _decide(commands_of(t, "mark_read"), [])


def mark_notifications_read(t: Tables) -> DataFrame:
    """The notifications with read flags applied: ``id, is_read``; idempotent.

    Named ids are reduced to distinct ids first, then left joined, so marking
    twice or marking unknown ids changes nothing.
    """
    named = (mark_notifications_read_commands(t).where("accepted")
             .select(F.col("notification_id").alias("id")).distinct().withColumn("_hit", F.lit(True)))
    return (t.notifications.join(named, "id", "left")
            .select("id", F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("is_read")).alias("is_read")))


def mark_notifications_read_changes(t: Tables) -> dict[str, DataFrame]:
    flags = mark_notifications_read(t).withColumnRenamed("is_read", "_r")
    return {"notifications": t.notifications.join(flags, "id")
            .withColumn("is_read", F.col("_r")).select(*t.notifications.columns)}


# ---------------------------------------------------------------- recovery codes

def match_recovery_codes(t: Tables) -> DataFrame:
    """Audit redeem attempts: ``seq, user_id, code_id, outcome``.

    Attempts are taken in ``seq`` order per user.  Each consumes the user's
    highest-id code with the same text that is not used, not consumed by an
    earlier attempt, created at or before the attempt and not yet expired.
    Outcomes: ``unknown_email``, ``invalid`` or ``accepted``.

    Attempts are joined to the codes they could use (same user and text,
    within the code's lifetime), and only those candidate sets are folded in
    ``seq`` order, one small group per (user, code text).
    """
    att = commands_of(t, "redeem").where("valid").select("seq", "at", "email", F.col("code").alias("_code"))
    users = t.users.select(F.col("id").alias("user_id"),
                           F.collate(F.col("email"), "UTF8_LCASE_RTRIM").alias("_ek"))
    att = att.join(users, F.collate(F.col("email"), "UTF8_LCASE_RTRIM") == F.col("_ek"), "left").drop("_ek")
    codes = (t.recovery_codes.where(F.coalesce(F.col("used"), F.lit(0)) != 1)
             .select(F.col("id").alias("code_id"), F.col("user_id").alias("_cu"),
                     F.col("code").alias("_cc"), F.col("created_at").alias("_cat"), "expires_at"))
    cand = att.join(codes, (F.col("user_id") == F.col("_cu")) & (F.col("_code") == F.col("_cc"))
                    & (F.col("_cat").isNull() | (F.col("_cat") <= F.col("at")))
                    & (F.col("at") < F.col("expires_at")))
    groups = cand.groupBy("user_id", "_code").agg(
        F.array_sort(F.collect_set(F.struct("seq", "code_id"))).alias("pairs"))

    def pick(acc, s):
        """Highest candidate code of attempt ``s`` not consumed so far."""
        free = F.filter("pairs", lambda p: (p["seq"] == s) & ~F.array_contains(acc["used"], p["code_id"]))
        return F.array_max(F.transform(free, lambda p: p["code_id"]))

    # Fold over the attempts of one group in seq order, consuming codes as it goes.
    fold = F.aggregate(
        F.array_distinct(F.transform("pairs", lambda p: p["seq"])),
        F.struct(F.array().cast("array<long>").alias("used"),
                 F.array().cast("array<struct<seq:long,code_id:long>>").alias("out")),
        lambda acc, s: F.struct(
            F.when(pick(acc, s).isNull(), acc["used"])
            .otherwise(F.concat(acc["used"], F.array(pick(acc, s)))).alias("used"),
            F.concat(acc["out"], F.array(F.struct(s.alias("seq"), pick(acc, s).alias("code_id"))))
            .alias("out")))
    matched = (groups.select(F.explode(fold["out"]).alias("m"))
               .select(F.col("m.seq").alias("seq"), F.col("m.code_id").alias("code_id"))
               .where(F.col("code_id").isNotNull()))
    return (att.join(matched, "seq", "left")
            .select("seq", "user_id", "code_id",
                    F.when(F.col("user_id").isNull(), F.lit("unknown_email"))
                    .when(F.col("code_id").isNotNull(), F.lit("accepted"))
                    .otherwise(F.lit("invalid")).alias("outcome")))



# Equivalent DuckDB SQL, written from the rules above without the Spark code; the tests compare both.

SET_PUSH_TOKENS_SQL = f"""
SELECT user_id, arg_max(push_token, seq) AS push_token
FROM {duck_commands_sql("push_token")} c
WHERE valid AND user_id IN (SELECT id FROM users)
GROUP BY user_id
"""

SET_USER_ACTIVE_SQL = f"""
SELECT user_id, active::INTEGER AS active FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn
  FROM {duck_commands_sql("set_active")} c
  WHERE valid AND actor_id <> user_id AND user_id IN (SELECT id FROM users))
WHERE rn = 1
"""

MARK_NOTIFICATIONS_READ_SQL = f"""
SELECT n.id, CASE WHEN n.id IN (SELECT notification_id FROM {duck_commands_sql("mark_read")} c WHERE valid)
                  THEN 1 ELSE n.is_read END AS is_read
FROM notifications n
"""

UPDATE_PROFILES_SQL = f"""
SELECT user_id, first_name, last_name, phone, emergency_name, emergency_phone FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn
  FROM {duck_commands_sql("profile")} c
  WHERE valid AND user_id IN (SELECT id FROM users))
WHERE rn = 1
"""

SET_PROFILE_PHOTOS_SQL = f"""
SELECT user_id, arg_max(lower(split_part(file_name, '.', -1)), seq) AS extension
FROM {duck_commands_sql("photo")} c
WHERE valid AND contains(file_name, '.')
  AND lower(split_part(file_name, '.', -1)) IN ('png', 'jpg', 'jpeg', 'gif', 'webp')
  AND user_id IN (SELECT id FROM users)
GROUP BY user_id
"""

# One sign-up at a time, in seq order, as a recursive walk carrying the keys taken so far.
_KEY = "strip_accents(lower(rtrim({}, ' ')))"

REGISTER_USERS_SQL = f"""
WITH RECURSIVE s AS (
  SELECT row_number() OVER (ORDER BY c.seq) AS rn, c.seq, c.valid,
    c.role_id IN (SELECT id FROM catalogs WHERE catalog = 'role') AS role_ok,
    {_KEY.format("c.email")} AS ek, {_KEY.format("c.national_id")} AS nk,
    {_KEY.format("c.email")} IN (SELECT {_KEY.format("email")} FROM users) AS e_used,
    {_KEY.format("c.national_id")} IN (SELECT {_KEY.format("national_id")} FROM users) AS n_used
  FROM {duck_commands_sql("sign_up")} c),
walk(rn, seq, reason, emails, nids) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[]
  UNION ALL
  SELECT s.rn, s.seq, d.reason,
    CASE WHEN d.reason IS NULL THEN list_append(w.emails, s.ek) ELSE w.emails END,
    CASE WHEN d.reason IS NULL THEN list_append(w.nids, s.nk) ELSE w.nids END
  FROM walk w JOIN s ON s.rn = w.rn + 1,
  LATERAL (SELECT CASE WHEN NOT s.valid THEN 'missing_field'
                       WHEN NOT coalesce(s.role_ok, false) THEN 'unknown_role'
                       WHEN s.e_used OR list_contains(w.emails, s.ek) THEN 'email_taken'
                       WHEN s.n_used OR list_contains(w.nids, s.nk) THEN 'national_id_taken' END AS reason) d)
SELECT seq, reason IS NULL AS accepted, reason FROM walk WHERE rn > 0
"""

MATCH_RECOVERY_CODES_SQL = f"""
WITH RECURSIVE a AS (
  SELECT row_number() OVER (ORDER BY c.seq) AS rn, c.seq, c."at", c.code, u.id AS user_id
  FROM {duck_commands_sql("redeem")} c
  LEFT JOIN users u ON lower(rtrim(u.email, ' ')) = lower(rtrim(c.email, ' '))
  WHERE c.valid),
walk(rn, seq, user_id, code_id, used) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, []::BIGINT[]
  UNION ALL
  SELECT a.rn, a.seq, a.user_id, p.code_id,
    CASE WHEN p.code_id IS NULL THEN w.used ELSE list_append(w.used, p.code_id) END
  FROM walk w JOIN a ON a.rn = w.rn + 1,
  LATERAL (SELECT max(r.id) AS code_id FROM recovery_codes r
           WHERE r.user_id = a.user_id AND r.code = a.code AND coalesce(r.used, 0) <> 1
             AND (r.created_at IS NULL OR r.created_at <= a."at") AND a."at" < r.expires_at
             AND NOT list_contains(w.used, r.id)) p)
SELECT seq, user_id, code_id,
  CASE WHEN user_id IS NULL THEN 'unknown_email' WHEN code_id IS NOT NULL THEN 'accepted' ELSE 'invalid' END AS outcome
FROM walk WHERE rn > 0
"""
