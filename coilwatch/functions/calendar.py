"""Calendar features for timezone-naive timestamps."""


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Return SQL expressions for calendar features, keyed by column name.

    Monday is day 0, and December to February is season 1. `is_weekend` is 0 for a null timestamp.
    """
    return {
        "hour": f"hour({timestamp})",
        "day_of_week": f"weekday({timestamp})",
        "month": f"month({timestamp})",
        "is_weekend": f"IF(weekday({timestamp}) >= 5, 1, 0)",
        "season": f"int(month({timestamp}) % 12 DIV 3 + 1)",
    }
