"""Tests for the image reader: small-file packing and consistent results across image sizes."""

import pytest

from delaycast.plans.execution import session_settings
from delaycast.plans.lineage import materialize
from delaycast.sources import files
from delaycast.sources.files import read_images

UNDECODABLE = (-1, -1, -1, -1, b"")


def write_image(spark, path, side=1):
    """Write a square image, black except for its first pixel, in the file extension's format."""
    jvm = spark._jvm
    image_class = jvm.java.awt.image.BufferedImage
    image = image_class(side, side, image_class.TYPE_INT_RGB)
    image.setRGB(0, 0, 0x010203)
    path.parent.mkdir(parents=True, exist_ok=True)
    assert jvm.javax.imageio.ImageIO.write(
        image, path.suffix[1:], jvm.java.io.File(str(path))
    )


def write_tiny_images(spark, image_dir, count):
    write_image(spark, first_path := image_dir / "0.png")
    for i in range(1, count):
        (image_dir / f"{i}.png").write_bytes(first_path.read_bytes())


def test_small_images_are_packed_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    write_tiny_images(spark, tmp_path, 100 * parallelism)
    images_df = read_images(spark, str(tmp_path))
    assert images_df.rdd.getNumPartitions() <= parallelism + 1
    assert images_df.filter("pixels = x'030201'").count() == 100 * parallelism


def test_large_images_get_separate_partitions_in_mixed_input(spark, tmp_path):
    write_tiny_images(spark, tmp_path, 500)
    for name in ("first.bmp", "second.bmp"):
        write_image(spark, tmp_path / name, 1000)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        images_df = read_images(spark, str(tmp_path))
        assignments = images_df.selectExpr("width", "spark_partition_id()").collect()
    assert (
        len({partition_id for width, partition_id in assignments if width == 1000}) == 2
    )


def test_codegen_is_disabled_only_while_decoding_small_images(
    spark, tmp_path, monkeypatch
):
    codegen_modes = []

    def materialize_spy(df):
        codegen_modes.append(spark.conf.get("spark.sql.codegen.factoryMode"))
        return materialize(df)

    monkeypatch.setattr(files, "materialize", materialize_spy)
    write_image(spark, tmp_path / "dot.png")
    original_conf = spark.conf.getAll
    read_images(spark, str(tmp_path))
    assert codegen_modes == ["NO_CODEGEN"] and spark.conf.getAll == original_conf


@pytest.mark.parametrize("side", [1, 400])
@pytest.mark.parametrize("drop", [False, True])
def test_edge_case_files_load_consistently_across_image_sizes(
    spark, tmp_path, side, drop
):
    write_image(spark, tmp_path / "square.bmp", side)
    for name in ("a b+c.png", "deep/er/a b+c.png", "_hidden.png"):
        write_image(spark, tmp_path / name)
    # Synthetic corrupt files.
    (tmp_path / "cut.png").write_bytes((tmp_path / "a b+c.png").read_bytes()[:20])
    (tmp_path / "notes.txt").write_text("no image")
    (tmp_path / "empty.png").touch()

    expected = [("a b+c.png", 1, 1, 3, 16, b"\3\2\1")] * 2
    expected.append(
        ("square.bmp", side, side, 3, 16, b"\3\2\1".ljust(3 * side**2, b"\0"))
    )
    expected += [] if drop else [("cut.png", *UNDECODABLE), ("notes.txt", *UNDECODABLE)]
    images_df = read_images(spark, str(tmp_path), drop_undecodable=drop)
    assert sorted(map(tuple, images_df.collect())) == sorted(expected)


def test_large_images_are_read_directly_from_source_files(spark, tmp_path):
    write_image(spark, tmp_path / "square.bmp", 400)
    assert len(read_images(spark, str(tmp_path)).inputFiles()) == 1


def test_empty_directory_returns_no_images(spark, tmp_path):
    assert read_images(spark, str(tmp_path)).collect() == []
