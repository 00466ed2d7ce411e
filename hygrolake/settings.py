"""Business rules shared across jobs."""

from datetime import timedelta

# All marts derive days, months and hours in this time zone; timestamps are stored in UTC.
LOCAL_ZONE = "America/New_York"

# Physical measurement ranges of the sensors (inclusive).
CELSIUS_RANGE = (-20, 60)
FAHRENHEIT_RANGE = (-4, 140)
HUMIDITY_RANGE = (0, 100)

# A reading at or above this relative humidity counts as high.
HIGH_HUMIDITY = 60

# Streak mart settings: assumed cadence, minimum streak duration and streaks retained per sensor.
MINUTES_PER_READING = 30
MIN_STREAK_MINUTES = 60
STREAKS_PER_SENSOR = 50

# Number of extreme days listed per category.
EXTREME_DAYS = 15

# Gaps up to MAX_GAP are normal. Longer gaps are warnings, and those over MAX_SILENCE are errors.
MAX_GAP = timedelta(hours=2)
MAX_SILENCE = timedelta(hours=6)

# Moving average window sizes by label: in readings at the assumed cadence, in days, and as durations.
READING_FRAMES = {"7d": 336, "30d": 1440}
DAY_FRAMES = {"7d": 7, "30d": 30}
TIME_FRAMES = {"7d": timedelta(days=7), "30d": timedelta(days=30)}

# Dashboard colour bands and their inclusive lower bounds.
TEMPERATURE_BANDS = {"blue": None, "green": 50, "orange": 85, "red": 95}
HUMIDITY_BANDS = {"green": None, "yellow": 50, "orange": 65, "red": 75}
FRESHNESS_BANDS = {"green": None, "red": 120}
