"""Column functions shared by batch and streaming jobs."""

from eventmart.functions.columns import (
    calendar_parts,
    clean_name,
    epoch_ms_to_timestamp,
    http_outcome,
    null_defaults,
    surrogate_key,
    time_series,
    to_double,
    to_int,
    typed_casts,
    utc_date,
    utc_hour,
)
