"""Domain constants used as parameter defaults.

These are the fleet's operating rules: consumption model, charging behaviour,
battery wear, reporting cadence, alert vocabularies and dispatch window.
Every operator takes them as keyword arguments so a caller can override them.
"""

# Energy model: base consumption in kWh/km and the extra share at full load.
BASE_KWH_PER_KM = 1.05
FULL_LOAD_PENALTY = 0.45
# Planning consumption used for range checks: 1.05 x (1 + 0.45 x 0.6) x 1.05.
PLANNING_KWH_PER_KM = 1.400175

# Nominal speeds in km/h: highway legs and the urban loop (origin == destination).
HIGHWAY_KMH = 78.0
URBAN_LOOP_KMH = 42.0

# Charging: floor below which a parked vehicle charges, target charge, charger
# efficiency, taper threshold and taper factor, fast-charge threshold.
CHARGE_FLOOR_PCT = 22.0
CHARGE_TARGET_PCT = 90.0
CHARGE_EFFICIENCY = 0.94
TAPER_ABOVE_PCT = 80.0
TAPER_FACTOR = 0.35
FAST_CHARGE_KW = 100.0

# Battery wear: health points lost over the rated cycle life, the extra wear
# factor of fast charging, and the floor of modelled health.
SOH_LOSS_OVER_CYCLE_LIFE = 20.0
FAST_CHARGE_WEAR = 1.6
SOH_FLOOR_PCT = 60.0

# Battery temperature model.
CHARGE_HEAT_C_PER_H = 1.4
CHARGE_TEMP_CAP_C = 48.0
IDLE_TARGET_C = 12.0
IDLE_RELAX_PER_H = 0.3
DRIVE_HEAT_C_PER_KWH = 0.02
DRIVE_TEMP_CAP_C = 52.0

# Reporting: distance event every 50 km.
DISTANCE_EVENT_KM = 50.0

# Low-charge latch: on below 15 %, off above 20 %.
LOW_SOC_ON_BELOW = 15.0
LOW_SOC_OFF_ABOVE = 20.0

# Faults: repeat reports further apart than this start a new episode (s);
# heartbeat reports are kept at most once per this period (s).
EPISODE_GAP_S = 3600
HEARTBEAT_EVERY_S = 900

# Dispatch window in UTC hours: 05:00 <= time < 21:00.
DISPATCH_START_HOUR = 5
DISPATCH_END_HOUR = 21

# Defaults for missing registry values.
DEFAULT_PAYLOAD_KG = 26000
DEFAULT_CHEMISTRY = "NMC"

# Per-file byte budget of NDJSON exports.
FILE_BYTE_BUDGET = 23_500_000

# Alert vocabularies.
MOMENTARY_CODES = ("harsh_braking", "harsh_acceleration", "over_speed")
LATCHING_CODES = (
    "brake_fault",
    "tyre_pressure_low",
    "coolant_temp_high",
    "charging_system_fault",
    "lamp_failure",
    "low_state_of_charge",
)
THRESHOLD_CODES = ("WARN_LOW_SOC", "WARN_BATTERY_COLD")

# Threshold alert rules: (code, reading column, strict upper bound, severity).
THRESHOLD_RULES = (
    ("WARN_LOW_SOC", "soc_pct", 20.0, "medium"),
    ("WARN_BATTERY_COLD", "battery_temp_c", 5.0, "low"),
)

# Chemistry options used to fill a missing registry chemistry, per maker, with
# weights; any maker not listed gets the default chemistry.
CHEMISTRY_OPTIONS = {
    "Arvena": (("NCA", 2), ("NMC", 1)),
    "Boltmark": (("LFP", 1),),
    "Skarde": (("NMC", 2), ("LFP", 1)),
    "Meridane": (("NMC", 2), ("LFP", 1)),
    "Dorvane": (("NMC", 1),),
    "Podwise": (("LFP", 1), ("NMC", 1)),
}

# Payload capacity in kg by battery capacity in kWh, used to fill a missing payload.
PAYLOAD_BY_CAPACITY = (
    (250, 27500),
    (300, 27000),
    (320, 26800),
    (350, 26500),
    (400, 26000),
    (450, 25500),
    (500, 25000),
    (600, 24000),
    (750, 22500),
)

# Planted-defect rates of the quality test harness.
DEFECT_RATE_SOC = 0.0005
DEFECT_RATE_CARGO = 0.008
DEFECT_RATE_POSITION = 0.001

# Great-circle earth radius in km.
EARTH_RADIUS_KM = 6371.0

# Implausible-step limits for continuity checks.
SOC_JUMP_PCT = 25.0
GPS_SPEED_LIMIT_KMH = 160.0

# Utilisation: intervals longer than this count as unknown (s).
UTILISATION_MAX_GAP_S = 3600

# Lateness thresholds of landed lines (s): hub lines and archive lines.
HUB_LATE_S = 3600
ARCHIVE_LATE_S = 172800
HUB_SOURCE = "event_hub/telemetry"
