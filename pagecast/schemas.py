"""Fixed schemas of the feed's payloads and of the normalised event.

Schemas are declared, never inferred: unknown JSON fields are ignored, missing ones become null,
and ids are kept as text (a JSON number decodes to its digits).
"""

from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# The nested fields of a raw feed event that the normaliser reads.
RAW_EVENT_SCHEMA = StructType(
    [
        StructField(
            "meta",
            StructType(
                [
                    StructField("domain", StringType()),
                    StructField("dt", StringType()),
                    StructField("id", StringType()),
                ]
            ),
        ),
        StructField(
            "performer",
            StructType(
                [
                    StructField("user_is_bot", BooleanType()),
                    StructField("user_id", StringType()),
                    StructField("user_text", StringType()),
                ]
            ),
        ),
        StructField("page_title", StringType()),
        StructField("page_id", StringType()),
    ]
)

# The flat event as the processed log's readers decode it.
EVENT_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("user_name", StringType()),
        StructField("domain", StringType()),
        StructField("created_at", StringType()),
        StructField("created_ts", StringType()),
        StructField("page_title", StringType()),
        StructField("is_bot", BooleanType()),
        StructField("page_id", StringType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Field order of a message in the processed log.
MESSAGE_FIELDS = [
    "domain",
    "created_at",
    "created_ts",
    "user_id",
    "user_name",
    "is_bot",
    "page_title",
    "page_id",
    "created_hour",
]
