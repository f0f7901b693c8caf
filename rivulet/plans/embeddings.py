"""Feature vectors of uploaded images from a small pretrained convolution network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rivulet.plans.pets import pet_image_catalog
from rivulet.sources.images import decode_bmp, resize_nearest, scale_pixels
from rivulet.sources.landing import read_table

KERNEL, STRIDE = 3, 2
#: Side to which images are resized: the network was trained on squares of it.
SIDE = 32
#: Images worked on at a time, which bounds memory however many files a batch of rows holds.
IMAGES = 64

Layer = tuple[np.ndarray, np.ndarray]


def read_layers(model: DataFrame) -> list[Layer]:
    """Weights (kernel row, kernel column, input, output channel) and biases, first layer first."""
    return [
        (np.array(row.weights, np.float32).reshape(KERNEL, KERNEL, row.in_channels, row.out_channels), np.array(row.biases, np.float32))
        for row in model.orderBy("layer_id").collect()
    ]


def convolved(pixels: np.ndarray, layer: Layer) -> np.ndarray:
    """One layer over images (image, row, column, channel): a border of zeros, negatives to 0."""
    weights, biases = layer
    bordered = np.pad(pixels, ((0, 0), (1, 1), (1, 1), (0, 0)))
    rows, columns = ((side - 1) // STRIDE + 1 for side in pixels.shape[1:3])
    total = np.broadcast_to(biases, (len(pixels), rows, columns, len(biases))).copy()
    for i in range(KERNEL):
        for j in range(KERNEL):
            total += bordered[:, i : i + STRIDE * rows : STRIDE, j : j + STRIDE * columns : STRIDE] @ weights[i, j]
    return np.maximum(total, 0)


def features(pixels: np.ndarray, layers: list[Layer]) -> np.ndarray:
    """One vector an image: the mean of each channel of the last layer."""
    for layer in layers:
        pixels = convolved(pixels, layer)
    return pixels.mean(axis=(1, 2))


def with_embeddings(images: DataFrame, model: DataFrame) -> DataFrame:
    """(path, embedding) of every image of ``images`` (path, content) that decodes.

    ``model`` has one row a layer; its weights are of fixed size and are broadcast.
    """
    layers = images.sparkSession.sparkContext.broadcast(read_layers(model))

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, IMAGES):
                part = batch.slice(at, IMAGES)
                decoded = [decode_bmp(data) for data in part.column("content").to_pylist()]
                known = [k for k, image in enumerate(decoded) if image is not None]
                if known:
                    pixels = np.stack([scale_pixels(resize_nearest(decoded[k], SIDE), "signed") for k in known])
                    vectors = pa.array(list(features(pixels, layers.value)), pa.list_(pa.float32()))
                    yield pa.RecordBatch.from_arrays([part.column("path").take(pa.array(known)), vectors], ["path", "embedding"])

    return images.select("path", "content").mapInArrow(embed, "path string, embedding array<float>")


def embed_pet_images(spark: SparkSession, root: str) -> DataFrame:
    """Feature vector of every uploaded image, with its id, split and label."""
    vectors = with_embeddings(read_table(spark, root, "pet_images"), read_table(spark, root, "image_model"))
    return pet_image_catalog(spark, root).select("path", "split", "file_id", "label").join(vectors, "path")
