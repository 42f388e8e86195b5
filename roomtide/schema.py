"""Column names, sampling intervals and table schemas shared across the library."""

# Maps each sensor name, as used in file names, to its wide-format column. Motion must be first.
SENSOR_COLUMNS = {
    "pir": "pir_value",
    "co2": "co2_value",
    "temperature": "temp_value",
    "light": "light_value",
    "humidity": "humidity_value",
}
# Documented sampling interval of each sensor, in seconds.
SAMPLING_SECONDS = {"pir": 10, "co2": 5, "temperature": 5, "light": 5, "humidity": 5}

SENSORS = tuple(SENSOR_COLUMNS)
CLIMATE_SENSORS = SENSORS[1:]
MEASUREMENTS = tuple(SENSOR_COLUMNS.values())
FEATURES = MEASUREMENTS[1:]
FEATURE_STEMS = {feature: feature.removesuffix("_value") for feature in FEATURES}

ROOM_TIME_KEY = ("room", "time")
SERIES = ("room", "sensor")
MESSAGE_KEY = ("msg_partition", "msg_offset")

READING_COLUMNS = ("time", "value", "room", "sensor")
WIDE_COLUMNS = (*MEASUREMENTS, "time", "room")
LABELLED_COLUMNS = (*FEATURES, "time", "room", "label")

# The topic that room gateways write to, and the two that predictions are routed to.
INPUT_TOPIC = "office-input"
ACTIVITY_TOPIC = "office-activity"
NO_ACTIVITY_TOPIC = "office-no-activity"
OUTPUT_TOPICS = (ACTIVITY_TOPIC, NO_ACTIVITY_TOPIC)

# Fraction of rows used for training, and the seed for all random operations.
TRAIN_FRACTION = 0.8
SEED = 142

FEATURE_FIELDS = ", ".join(f"{feature} DOUBLE" for feature in FEATURES)
ROOM_TIME_FIELDS = "room STRING, time TIMESTAMP"
READINGS_SCHEMA = "time TIMESTAMP, value DOUBLE, room STRING, sensor STRING"
WIDE_SCHEMA = f"pir_value DOUBLE, {FEATURE_FIELDS}, time TIMESTAMP, room STRING"
LABELLED_SCHEMA = f"{FEATURE_FIELDS}, time TIMESTAMP, room STRING, label INT"
LINES_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"
MESSAGE_KEY_FIELDS = "msg_partition INT, msg_offset BIGINT"
MESSAGES_SCHEMA = f"{MESSAGE_KEY_FIELDS}, msg_time TIMESTAMP, value BINARY"
SCORES_SCHEMA = (
    "model_version STRING, room STRING, time TIMESTAMP, probability DOUBLE, label INT"
)
ROOMS_SCHEMA = "room STRING, building STRING, floor_no INT"
