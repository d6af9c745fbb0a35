"""Column expressions shared by the reports and loads; all run inside the JVM."""

from lodestar.functions.expressions import (
    day_label, epoch_date, epoch_zone_date, month_index, month_label, month_text, null_to_zero,
    plain_double_text, round_half_away, safe_ratio, week_start, net_share_score,
)
