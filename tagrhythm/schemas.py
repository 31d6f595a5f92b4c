"""Input schemas and the key columns shared across tables."""

# A job analyses one building up to one trigger date. A series is one tag of one device in one job.
JOB_KEYS = ("building_id", "trigger_date")
DEVICE_KEYS = (*JOB_KEYS, "device_id")
SERIES_KEYS = (*DEVICE_KEYS, "tag_id")
SERIES_SCHEMA = "building_id bigint, trigger_date date, device_id bigint, tag_id bigint"

# Series with identical rows, such as the three phases of a current, share one signal.
SIGNAL_KEYS = ("signal_id",)
# A feed is all the data from one device. High-volume feeds are split into multiple shards.
SHARD_KEYS = ("feed_id", "shard_no")
# A local time range with inclusive bounds.
SPAN_COLUMNS = ("first_wall_s", "last_wall_s")

INPUT_SCHEMAS = {
    "curve_jobs": "job_id bigint, building_id bigint, start_date date, trigger_date date",
    "building_hierarchy": "building_id bigint, customer_id bigint",
    "sensor_tags": "tag_id bigint, tag_type int",
    "device_tags": "customer_id bigint, device_id bigint, tag_name string, tag_id bigint",
    "readings": "tag_id bigint, epoch_s bigint, value double, received_s bigint",
    "reading_payloads": (
        "payload_id bigint, tag_id bigint, from_s bigint, to_s bigint, fetched_s bigint, payload string"
    ),
}
