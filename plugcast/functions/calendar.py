"""SQL expressions that derive calendar features from a timestamp column."""

# US federal holidays on a fixed date: (month, day).
FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))

# Floating US federal holidays: (month, weekday with Monday = 0, earliest day of the month).
WEEKDAY_HOLIDAYS = (
    (1, 0, 15),
    (2, 0, 15),
    (5, 0, 25),
    (9, 0, 1),
    (10, 0, 8),
    (11, 3, 22),
)

# Morning and evening peak hours: (first hour, last hour), inclusive.
PEAK_HOURS = ((7, 10), (16, 20))

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _is_holiday_sql(timestamp_col: str) -> str:
    """Build a SQL predicate for observed US federal holidays.

    A fixed-date holiday is observed on the preceding Friday if it falls on a Saturday, or the next Monday if on a Sunday.
    """
    day = f"CAST({timestamp_col} AS DATE)"
    fixed_dates = ", ".join(
        str(100 * month + day_of_month) for month, day_of_month in FIXED_HOLIDAYS
    )

    def is_fixed_holiday(date: str) -> str:
        return f"100 * month({date}) + day({date}) IN ({fixed_dates})"

    conditions = [
        f"weekday({day}) < 5 AND {is_fixed_holiday(day)}",
        f"weekday({day}) = 4 AND {is_fixed_holiday(f'{day} + 1')}",
        f"weekday({day}) = 0 AND {is_fixed_holiday(f'{day} - 1')}",
        *(
            f"month({day}) = {month} AND weekday({day}) = {weekday} AND day({day}) BETWEEN {min_day} AND {min_day + 6}"
            for month, weekday, min_day in WEEKDAY_HOLIDAYS
        ),
    ]
    return " OR ".join(conditions)


def build_calendar_expressions(timestamp_col: str) -> dict[str, str]:
    """Return SQL expressions for the 15 calendar features of `timestamp_col`, keyed by feature name."""
    hour = f"hour({timestamp_col})"
    weekday = f"weekday({timestamp_col})"
    month = f"month({timestamp_col})"
    is_weekend = f"{weekday} >= 5"
    is_holiday = _is_holiday_sql(timestamp_col)
    is_peak = " OR ".join(
        f"{hour} BETWEEN {start} AND {end}" for start, end in PEAK_HOURS
    )
    cycles = {"hour": (hour, 24), "dow": (weekday, 7), "month": (month, 12)}
    return {
        "hour": hour,
        "day_of_week": weekday,
        "month": month,
        "quarter": f"quarter({timestamp_col})",
        "season": f"int({month} % 12 DIV 3 + 1)",
        "is_weekend": f"int({is_weekend})",
        "is_holiday": f"int({is_holiday})",
        "is_holiday_or_weekend": f"int({is_weekend} OR {is_holiday})",
        "is_peak_hour": f"int({is_peak})",
        **{
            f"{cycle}_{trig_func}": f"{trig_func}(2 * pi() * {position} / {period})"
            for cycle, (position, period) in cycles.items()
            for trig_func in ("sin", "cos")
        },
    }
