"""Column expressions shared by every job: address and name formatting, hashes, clock arithmetic."""

from cohortcast.functions.text import (
    batch_token,
    email_md5,
    export_clean,
    greeting_name,
    like_as_regex,
    matches_like,
    normalize_email,
    title_case,
    valid_email,
)
from cohortcast.functions.clock import (
    elapsed_label,
    iso_local,
    iso_utc,
    local_label,
    next_run_time,
    ntz_literal,
    same_day,
    schedule_end,
    send_time,
    truncate_to_millis,
    utc_offset_label,
)

__all__ = [
    "batch_token",
    "email_md5",
    "export_clean",
    "greeting_name",
    "like_as_regex",
    "matches_like",
    "normalize_email",
    "title_case",
    "valid_email",
    "elapsed_label",
    "iso_local",
    "iso_utc",
    "local_label",
    "next_run_time",
    "ntz_literal",
    "same_day",
    "schedule_end",
    "send_time",
    "truncate_to_millis",
    "utc_offset_label",
]
