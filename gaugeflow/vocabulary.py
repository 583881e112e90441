"""Domain constants shared by the service, tables and jobs."""

# Measured variables as named by the service: rain (mm), level (cm), flow (m^3/s), stage (cm).
RAIN = "chuva"
LEVEL = "nivel"
FLOW = "vazao"
STAGE = "cota"
VARIABLES = (RAIN, LEVEL, FLOW, STAGE)
RIVER_VARIABLES = (LEVEL, FLOW, STAGE)

# Station types: daily river gauges, daily rain gauges, and stations reporting at least hourly.
RIVER_GAUGE = "fluviometrica"
RAIN_GAUGE = "pluviometrica"
TELEMETRIC = "telemetric"
STATION_TYPES = (RIVER_GAUGE, RAIN_GAUGE, TELEMETRIC)

# Fetch results.
HAS_DATA = "has_data"
EMPTY = "empty"
ERROR = "error"

# Series statuses. A series with repeated consecutive failures has the status ERROR.
UNKNOWN = "unknown"
ACTIVE = "active"
INACTIVE = "inactive"

# Inventory kinds: all stations, or active telemetric stations only.
FULL_INVENTORY = "full"
ACTIVE_INVENTORY = "active"
INVENTORY_KINDS = (FULL_INVENTORY, ACTIVE_INVENTORY)

# Country-level region: the union of all other regions.
WHOLE_COUNTRY = "BR"

# Experiment names are used as folder names, so they must be path-safe.
EXPERIMENT_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]*"

# Service methods that return readings, and the XML tags and data type codes they use.
DAILY_METHOD = "HidroSerieHistorica"
TELEMETRY_METHOD = "DadosHidrometeorologicos"
TIME_TAG = "DataHora"
TELEMETRY_TAGS = {RAIN: "Chuva", LEVEL: "Nivel", FLOW: "Vazao", STAGE: "Cota"}
DAILY_TAGS = {RAIN: "Chuva", LEVEL: "Cota", FLOW: "Vazao", STAGE: "Cota"}
DAILY_DATA_TYPES = {RAIN: "2", LEVEL: "1", FLOW: "3", STAGE: "1"}
