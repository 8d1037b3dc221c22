"""Business rules as data: synonym lists, city maps, band cut points and weights.

Every value here decides what the jobs that use it return; the jobs turn them
into column expressions through ``gridlake.functions.columns``.
"""

from __future__ import annotations

# Market-type synonyms (matched on lower(trim(market_type))); anything else is "unknown".
MARKET_TYPE_SYNONYMS = [
    ("day_ahead", ["day_ahead", "day-ahead", "da"]),
    ("intraday", ["intraday", "intra-day", "id"]),
    ("balancing", ["balancing", "regulation", "bal"]),
]

# Weather city -> country, matched on lower(region) without trimming; else "UNKNOWN".
WEATHER_CITY_COUNTRY = [
    ("DK", ["copenhagen", "aarhus"]),
    ("NO", ["oslo", "bergen", "trondheim"]),
    ("SE", ["stockholm", "gothenburg", "malmö", "malmo", "uppsala"]),
    ("FI", ["helsinki", "tampere", "turku"]),
]

# Weather alert synonyms (matched on lower(trim(weather_alert_level))); else "none".
ALERT_LEVEL_SYNONYMS = [
    ("low", ["green", "low", "minor", "advisory"]),
    ("moderate", ["yellow", "moderate", "warning", "medium"]),
    ("high", ["orange", "high", "severe"]),
    ("critical", ["red", "critical", "extreme", "dangerous"]),
]

# Incident severity synonyms (matched on lower(trim(severity))); anything else is "medium".
SEVERITY_SYNONYMS = [
    ("critical", ["critical", "crit"]),
    ("high", ["high"]),
    ("medium", ["medium", "med", "moderate"]),
    ("low", ["low", "minor"]),
]
SEVERITY_DEFAULT = "medium"

# Incident type synonyms (matched on lower(trim(event_type))); anything else is "other".
EVENT_TYPE_SYNONYMS = [
    ("equipment_failure", ["equipment_failure", "failure", "fault"]),
    ("planned_maintenance", ["planned_maintenance", "maintenance", "scheduled"]),
    ("unplanned_outage", ["unplanned_outage", "outage", "blackout"]),
    ("voltage_fluctuation", ["voltage_fluctuation", "fluctuation", "voltage"]),
    ("weather_damage", ["weather_damage", "storm", "weather"]),
    ("overload", ["overload", "overcurrent"]),
    ("alarm", ["alarm"]),
]

# Normalised incident type -> broad category; anything else is "other".
EVENT_CATEGORY = [
    ("outage", ["unplanned_outage"]),
    ("voltage_issue", ["voltage_fluctuation", "alarm"]),
    ("overload", ["overload"]),
    ("fault", ["equipment_failure"]),
    ("maintenance", ["planned_maintenance"]),
    ("weather", ["weather_damage"]),
]

# Incident city -> country, case-sensitive; an unmapped city is kept unchanged.
EVENT_CITY_COUNTRY = [
    ("DK", ["Copenhagen", "Aarhus"]),
    ("NO", ["Oslo", "Bergen", "Trondheim", "Stavanger"]),
    ("SE", ["Stockholm", "Gothenburg", "Malmo", "Uppsala"]),
    ("FI", ["Helsinki", "Tampere", "Turku", "Oulu"]),
]

# Asset city -> country used by the insight jobs, case-sensitive; anything else is NULL.
INSIGHT_CITY_COUNTRY = [
    ("FI", ["Helsinki", "Turku", "Tampere"]),
    ("DK", ["Copenhagen"]),
    ("SE", ["Gothenburg", "Malmo"]),
]

# Country code -> country name, used to fill a missing region country and to rate countries.
COUNTRY_NAMES = [("FI", "Finland"), ("DK", "Denmark"), ("NO", "Norway"), ("SE", "Sweden")]

# Raw incident severity -> weight of its duration in the weighted duration score; else 1.
DURATION_SEVERITY_WEIGHTS = [("critical", 3.0), ("high", 2.0), ("medium", 1.5)]
DURATION_SEVERITY_DEFAULT = 1.0

# Operational condition labels in business order (best first).
CONDITION_ORDER = ["EXCELLENT", "GOOD", "FAIR", "POOR", "CRITICAL"]
WEATHER_RISK_LEVELS = ["LOW", "MODERATE", "ELEVATED", "HIGH", "EXTREME"]
PRIORITY_BANDS = ["critical_priority", "high_priority", "medium_priority", "low_priority"]

# Regional health blend.
RISK_WEIGHTS = {"market": 0.2, "weather": 0.3, "incident": 0.5}
MAX_WEATHER_RISK = 9.0
FI_RISK_MULTIPLIER = 1.2

# Default expectations and limits.
GOLD_EXPECTED_ROWS = {"gold_market_daily": 60, "gold_weather_daily": 60,
                      "gold_regional_condition": 60, "gold_incident_daily": None}
FRESHNESS_LIMIT_HOURS = 48
# Year used to age assets, and the clock used by freshness checks, when none is given.
DEFAULT_AS_OF_YEAR = 2026
DEFAULT_AS_OF = "2024-04-01 00:00:00"
