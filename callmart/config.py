"""Constants and tunable settings shared by every job.

The values in this module are part of the reporting contract of the contact
centre: outcome codes, metric labels and month names are output data and
must keep their exact spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Outcome (disposition) codes a telephony platform reports, in the order the
# mart query lists them. A NULL disposition is read as UNDEFINED.
KNOWN_DISPOSITIONS = (
    "CALLBACK_REQUESTED", "CALLER_TERMINATED", "CALLEE_TERMINATED", "ABANDONED",
    "SYSTEM_DISCONNECTED", "ABANDONED_RINGING", "ABANDONED_QUEUE",
    "CLOSED_WITHOUT_REPLY", "SENT", "UNDEFINED", "REPLIED", "NO_ANSWER",
    "TRANSFERRED", "CONFERENCED", "CALLER_TRANSFERRED", "CALLED_PARTY_BUSY",
    "FORWARDED", "NETWORK_BUSY", "SELF_SERVICE",
)

# Known codes that close a contact with a final outcome (all known codes except
# CALLBACK_REQUESTED and CONFERENCED): the contacts counted in total volume.
FINAL_DISPOSITIONS = (
    "CALLER_TERMINATED", "CALLEE_TERMINATED", "ABANDONED", "SYSTEM_DISCONNECTED",
    "ABANDONED_RINGING", "ABANDONED_QUEUE", "CLOSED_WITHOUT_REPLY", "SENT",
    "UNDEFINED", "REPLIED", "NO_ANSWER", "TRANSFERRED", "CALLER_TRANSFERRED",
    "CALLED_PARTY_BUSY", "FORWARDED", "NETWORK_BUSY", "SELF_SERVICE",
)

# Codes meaning an operator answered the contact.
ANSWERED_DISPOSITIONS = (
    "CALLEE_TERMINATED", "CALLER_TERMINATED", "CALLER_TRANSFERRED", "REPLIED",
    "SENT", "TRANSFERRED", "FORWARDED",
)

# Codes of a disconnect without a reported outcome.
DISCONNECT_DISPOSITIONS = ("SYSTEM_DISCONNECTED", "UNDEFINED")

# Codes of contacts lost at a given stage.
LOST_RING_DISPOSITIONS = ("ABANDONED_RINGING", "NO_ANSWER")
UNREACHED_DISPOSITIONS = ("CALLED_PARTY_BUSY", "NETWORK_BUSY")
LOST_SHORT_DISPOSITIONS = (
    "ABANDONED_QUEUE", "ABANDONED_RINGING", "NO_ANSWER", "CALLED_PARTY_BUSY",
    "NETWORK_BUSY",
)
TRANSFER_DISPOSITIONS = ("CALLER_TRANSFERRED", "TRANSFERRED", "FORWARDED")
AUTODIAL_DISPOSITIONS = ("ABANDONED", "SYSTEM_DISCONNECTED", "UNDEFINED")

# Upper-case Russian month names for months 1 to 12, as the calendar report
# prints them.
RUSSIAN_MONTHS = (
    "ЯНВАРЬ", "ФЕВРАЛЬ", "МАРТ", "АПРЕЛЬ", "МАЙ", "ИЮНЬ",
    "ИЮЛЬ", "АВГУСТ", "СЕНТЯБРЬ", "ОКТЯБРЬ", "НОЯБРЬ", "ДЕКАБРЬ",
)

# Metric type labels of the mart and the report.
SERVICE_METRIC = "СЕРВИСНАЯ МЕТРИКА"
TIMING_METRIC = "ТАЙМИНГ"
VOLUME_METRIC = "КОЛИЧЕСТВЕННАЯ МЕТРИКА"
NONAME = "NONAME"

# Mart job and source table names used by the refresh's registry lookups.
MART_SCRIPT_NAME = "calc_mart_call_detail"
MART_SOURCE_TABLE = "call_detail"

# Audit statuses.
STATUS_STARTED = 1
STATUS_FAILED = 2
STATUS_DONE = 3

# Far-future date that closes an open validity range.
FAR_FUTURE = "9999-12-31 00:00:00"

# The date a job that never ran carries as its last run.
NEVER_RAN = "1970-01-01 00:00:00"


@dataclass(frozen=True)
class MartSettings:
    """Tunable rules of the hourly mart.

    offset_hours: local time minus stored time.
    short_wait_s: a lost contact waiting less than this is a short abandon.
    conference_chat_clients: clients whose CONFERENCED chats count as
        ordinary contacts (their chat platform reports a hand-over that way).
    sl_denominator: 'add' sums total, IVR losses, IVR service and short
        abandons; 'subtract' takes them away from total, like the report.
    """

    offset_hours: int = 3
    short_wait_s: int = 5
    conference_chat_clients: tuple[str, ...] = ("Lumo Retail",)
    sl_denominator: str = "add"


@dataclass(frozen=True)
class ReportSettings:
    """Scope of the calendar report and its first-contact-resolution rule."""

    allow_clients: tuple[str, ...] = ("Северный Луч", "Lumo Retail", "Тихая Гавань")
    deny_clients: tuple[str, ...] = ("Тихая Гавань",)
    first_day: str = "2023-12-01"
    last_day: str = "2024-01-12"
    fcr_hours: int = 24


DEFAULT_MART = MartSettings()
DEFAULT_REPORT = ReportSettings()


@dataclass(frozen=True)
class WantedLinks:
    """Job-table pairs a deployment expects in its registry."""

    pairs: tuple[tuple[str, str], ...] = field(default_factory=lambda: (
        ("calc_mart_call_detail", "call_detail"),
        ("calc_mart_call_detail", "email_detail"),
        ("calc_operator_load", "call_detail"),
        ("calc_report_calendar", "chat_detail"),
        ("calc_grid_service", "ivr_detail"),
    ))
