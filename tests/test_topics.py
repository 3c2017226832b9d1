import pytest

from langpulse.sources.topics import kafka_location, open_topic


def test_kafka_locations_parse():
    assert kafka_location("kafka://a:9092,b:9092/Users") == ("a:9092,b:9092", "Users")
    assert kafka_location("/data/topics/Users") is None
    with pytest.raises(ValueError):
        kafka_location("kafka://a:9092")


def test_folder_topics_open_as_batch_and_stream(spark, data_root):
    path = f"{data_root}/sf0.001/question_records.parquet"
    batch = open_topic(spark, path)
    assert batch.columns == ["offset", "partition", "timestamp", "key", "value"]
    assert open_topic(spark, path, stream=True).isStreaming
