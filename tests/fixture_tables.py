"""A small hand-worked set of photo, tag-file and score tables, written as parquet for the tests.

All rows are made up for the tests.
"""

import datetime as dt

ROOT = "hdfs://nn.invalid:9000/data"
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# item: (tags in file order or None for no tag file, first three probabilities or None for no photo/score)
ITEMS = {
    "1": (["sky", "sea"], [0.7, 0.2, 0.1]),
    "2": (["sky", "dog"], [0.5, 0.4, 0.1]),
    "3": (["dog", "sky", "park"], [0.1, 0.6, 0.3]),
    "4": (["rare"], [0.9, 0.05, 0.05]),
    "5": (["sea"], None),
    "6": (None, [0.1, 0.1, 0.8]),
}


def probabilities(first):
    return [float(x) for x in first] + [0.0] * (1008 - len(first))


def write_fixture(spark, folder):
    photos, tag_files, scores = [], [], []
    for i, (tags, probs) in ITEMS.items():
        t = T0 + dt.timedelta(hours=int(i))
        if probs is not None:
            jpeg = bytes([0xFF, 0xD8, 0xFF, int(i)])
            photos.append((f"{ROOT}/photos/im{i}.jpg", t, len(jpeg), bytearray(jpeg)))
            scores.append((i, "clf-v3", t, probabilities(probs)))
        if tags is not None:
            body = ("\r\n".join(tags) + "\r\n").encode()
            tag_files.append((f"{ROOT}/meta/tags/tags{i}.txt", t, len(body), bytearray(body)))
    listing = "path string, modification_time timestamp, length bigint, content binary"
    spark.createDataFrame(photos, listing).write.parquet(f"{folder}/photo_files.parquet")
    spark.createDataFrame(tag_files, listing).write.parquet(f"{folder}/tag_files.parquet")
    spark.createDataFrame(scores, "item_id string, model string, scored_at timestamp, probabilities array<float>").write.parquet(
        f"{folder}/class_scores.parquet"
    )
    return folder
