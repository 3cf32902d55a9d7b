"""Column expressions shared by the jobs: dates, money and text."""

from wardflow.functions.dates import (
    age_group,
    age_years,
    month_name,
    month_start,
    whole_days,
    whole_hours,
    hours_between,
    local_ts,
    micros_between,
)
from wardflow.functions.money import format_currency, round_money
from wardflow.functions.text import email_domain, full_name, letter_words, normalized_email_domain

__all__ = [
    "age_group",
    "age_years",
    "email_domain",
    "format_currency",
    "full_name",
    "hours_between",
    "letter_words",
    "local_ts",
    "micros_between",
    "month_name",
    "month_start",
    "normalized_email_domain",
    "round_money",
    "whole_days",
    "whole_hours",
]
