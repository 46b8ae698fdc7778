"""Photos, tag files and scores for tests that need many items. All rows are made up."""

from datetime import datetime, timezone

import numpy as np

WHEN = datetime(2026, 1, 1, tzinfo=timezone.utc)
FILES = "path string, modification_time timestamp, length long, content binary"
SCORES = "item_id string, model string, scored_at timestamp, probabilities array<float>"


def photo_tables(spark, items):
    """The input tables for ``items``: (item_id, tags or None for no tag file, {category: score} or an array or None for no score)."""
    photos, files, runs = [], [], []
    for item, tags, scores in items:
        photos.append((f"x/im{item}.jpg", WHEN, 1, bytearray(b"a")))
        if tags is not None:
            body = "\n".join(tags).encode()
            files.append((f"x/tags{item}.txt", WHEN, len(body), bytearray(body)))
        if scores is not None:
            row = np.zeros(1008) if isinstance(scores, dict) else np.asarray(scores)
            for category, score in scores.items() if isinstance(scores, dict) else ():
                row[category] = score
            runs.append((item, "m", WHEN, row.astype("float32").tolist()))
    return {
        "photo_files": spark.createDataFrame(photos, FILES),
        "tag_files": spark.createDataFrame(files, FILES),
        "class_scores": spark.createDataFrame(runs, SCORES),
    }
