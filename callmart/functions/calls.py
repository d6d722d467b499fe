"""Column expressions over call records.

Every rule here is a built-in Spark expression, so the operators that use
them stay in whole-stage code generation. The flag rules follow one
convention: a NULL comparison makes the flag 0, never NULL, which is why they
are written as `when(cond, 1).otherwise(0)` rather than `cond.cast('int')`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callmart import config as C
from callmart.functions.timefns import add_hours, col, day_start, hour_start


def direction(caller: str | Column = "caller_phone_type",
              callee: str | Column = "callee_phone_type") -> Column:
    """Direction of a contact from the caller and callee phone types.

    EXTERNAL to INTERNAL (or to an unknown callee) is inbound, INTERNAL or an
    unknown caller to EXTERNAL is outbound; both external or both internal
    are 'external' and 'internal'; any other text gives 'other'. Text is
    compared exactly.
    """
    a, b = col(caller), col(callee)
    ext_a, int_a, null_a = a == "EXTERNAL", a == "INTERNAL", a.isNull()
    ext_b, int_b, null_b = b == "EXTERNAL", b == "INTERNAL", b.isNull()
    return (
        F.when(ext_a & (int_b | null_b), "in")
        .when((int_a | null_a) & ext_b, "out")
        .when(ext_a & ext_b, "external")
        .when((int_a & (int_b | null_b)) | (null_a & int_b), "internal")
        .otherwise("other")
    )


def outcome(disposition: str | Column = "disposition") -> Column:
    """The disposition with NULL read as UNDEFINED."""
    return F.coalesce(col(disposition), F.lit("UNDEFINED"))


def flag(cond: Column) -> Column:
    """1 when cond is true, 0 when it is false or NULL."""
    return F.when(cond, 1).otherwise(0)


def wait_time(queue: str | Column = "queue_time", pending: str | Column = "pending_time") -> Column:
    """Seconds waited before an answer: queue plus ringing; NULL if either is."""
    return col(queue) + col(pending)


def operator_id(call_type: str | Column = "call_type") -> Column:
    """Operator login handling the contact: callee on inbound, caller on outbound."""
    ct = col(call_type)
    return F.when(ct == "in", F.col("callee_login_id")).when(ct == "out", F.col("caller_login_id"))


def local_start(settings: C.MartSettings = C.DEFAULT_MART) -> Column:
    return add_hours("start_time", settings.offset_hours)


def local_hour_keys(settings: C.MartSettings = C.DEFAULT_MART) -> list[Column]:
    """dt_d (local midnight) and dt_n_h (local hour 0-23) of start_time."""
    ls = local_start(settings)
    return [day_start(ls).alias("dt_d"), F.hour(ls).alias("dt_n_h")]


def local_day(settings: C.MartSettings = C.DEFAULT_MART) -> Column:
    """Local calendar date of start_time."""
    return F.to_date(local_start(settings))


def local_hour(settings: C.MartSettings = C.DEFAULT_MART) -> Column:
    return hour_start(local_start(settings))


def service_key(service: str | Column = "service_name") -> Column:
    """Service name with NULL read as '0', the dictionary's join key."""
    return F.coalesce(col(service), F.lit("0"))


def conference_counts(settings: C.MartSettings, client: str | Column = "client") -> Column:
    """X: a conferenced chat of a client whose chat hand-overs count as contacts."""
    if not settings.conference_chat_clients:
        return F.lit(False)
    return ((outcome() == "CONFERENCED") & (F.col("media_type") == "CHAT")
            & col(client).isin(*settings.conference_chat_clients))


def disposition_flag_columns(settings: C.MartSettings = C.DEFAULT_MART,
                             client: str | Column | None = "client") -> dict[str, Column]:
    """The 22 zero-or-one row flags behind every mart and report measure.

    client names the enriched client column used by the conference-chat
    rule; None turns that rule off (the report has no such rule).
    """
    d = outcome()
    talk, pending, queue = F.col("talk_time"), F.col("pending_time"), F.col("queue_time")
    wait = wait_time()
    x = conference_counts(settings, client) if client is not None else F.lit(False)
    u = d.isin(*C.DISCONNECT_DISPOSITIONS)
    ux = u | x
    short = settings.short_wait_s
    not_email = F.coalesce(F.col("media_type"), F.lit("0")) != "EMAIL"
    out = F.col("call_type") == "out"
    return {
        "flag_new_disposition": flag(~d.isin(*C.KNOWN_DISPOSITIONS)),
        "flag_callback": flag(d == "CALLBACK_REQUESTED"),
        "flag_conferenc": flag(d == "CONFERENCED"),
        "call_all": flag(d.isin(*C.FINAL_DISPOSITIONS) | x),
        "flag_answer": flag(d.isin(*C.ANSWERED_DISPOSITIONS)),
        "flag_with_talk": flag((talk > 0) & ((u & not_email) | x)),
        "flag_answer_ivr": flag(d == "SELF_SERVICE"),
        "flag_not_reply": flag(d == "CLOSED_WITHOUT_REPLY"),
        "flag_lost_ivr": flag(d == "ABANDONED"),
        "flag_no_talk_no_ring_no_que": flag(ux & (talk == 0) & (pending == 0) & (queue == 0)),
        "flag_lost_que": flag(d == "ABANDONED_QUEUE"),
        "flag_no_talk_no_ring_with_que": flag(ux & (talk == 0) & (pending == 0) & (queue > 0)),
        "flag_lost_ring": flag(d.isin(*C.LOST_RING_DISPOSITIONS)),
        "flag_no_talk_with_ring": flag(ux & (talk == 0) & (pending > 0)),
        "flag_not_reach": flag(d.isin(*C.UNREACHED_DISPOSITIONS)),
        "flag_no_talk": flag(ux & (talk == 0)),
        "flag_lost_que_short": flag(d.isin(*C.LOST_SHORT_DISPOSITIONS) & (wait < short)),
        "flag_no_talk_with_que_short": flag(ux & (talk == 0) & (wait > 0) & (wait < short)),
        "flag_transfer": flag(d.isin(*C.TRANSFER_DISPOSITIONS)),
        "flag_out_autodial": flag(d.isin(*C.AUTODIAL_DISPOSITIONS) & F.col("caller_login_id").isNull()
                                  & out & (talk == 0)),
        "flag_out_manual_call": flag(F.col("caller_login_id").isNotNull() & out),
        "flag_disconnect": flag(u),
    }


FLAG_NAMES = (
    "flag_new_disposition", "flag_callback", "flag_conferenc", "call_all", "flag_answer",
    "flag_with_talk", "flag_answer_ivr", "flag_not_reply", "flag_lost_ivr",
    "flag_no_talk_no_ring_no_que", "flag_lost_que", "flag_no_talk_no_ring_with_que",
    "flag_lost_ring", "flag_no_talk_with_ring", "flag_not_reach", "flag_no_talk",
    "flag_lost_que_short", "flag_no_talk_with_que_short", "flag_transfer",
    "flag_out_autodial", "flag_out_manual_call", "flag_disconnect",
)
