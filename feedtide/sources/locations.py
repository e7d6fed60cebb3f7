"""Open stores, topics and feeds from location strings, such as command-line arguments."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedtide.schemas import DELIVERY_SCHEMA, TOPIC_RECORD_SCHEMA
from feedtide.sources.database import DatabaseStore
from feedtide.sources.stores import FolderStore, Store
from feedtide.sources.topics import FolderTopic, KafkaTopic, Topic, with_batch_limit


def open_store(spark: SparkSession, location: str) -> Store:
    """Return a database store for a ``jdbc:`` URL, or a folder store for any other location."""
    if location.startswith("jdbc:"):
        return DatabaseStore.configured(spark, location)
    return FolderStore(spark, location)


def open_topic(location: str) -> Topic:
    """The topic at ``kafka://host:port/name``, or else the folder at ``location``.

    Either may end in options for Spark's source, as in ``?maxFilesPerTrigger=100``. A folder
    also takes ``partitions``, the number of partitions that it deals published messages out to.
    """
    base_location, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    if not base_location.startswith("kafka://"):
        num_partitions = int(options.pop("partitions", 1))
        return FolderTopic(base_location, options, num_partitions)
    url = urlsplit(base_location)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError("a Kafka topic is written as kafka://host:port/name")
    return KafkaTopic(url.netloc, topic_name, options)


def open_feed(spark: SparkSession, location: str, checkpoint_dir: str) -> DataFrame:
    """Stream deliveries from a Kafka topic of status messages or from a Parquet folder."""
    if not location.startswith("kafka://"):
        return (
            spark.readStream.schema(DELIVERY_SCHEMA)
            .options(**with_batch_limit(spark))
            .parquet(location)
        )
    records = open_topic(location).subscribe(spark, checkpoint_dir)
    deliveries = records.select(*TOPIC_RECORD_SCHEMA.names).toDF(*DELIVERY_SCHEMA.names)
    return deliveries.withColumn("payload", deliveries["payload"].cast("string"))
