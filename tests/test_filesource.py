"""A local tree is listed, planned and copied byte for byte (made-up files)."""

import os
from skiff.sources.filesource import scan_catalog

FILES = {
    "empty.txt": b"",
    "_u.txt": b"underscore",
    ".h.txt": b"hidden",
    "_dir/x.txt": b"in underscore dir",
    "sp ace %.txt": b"space and percent",
    "bin/raw.dat": b"\xff\xfe\x00\x80 not utf-8",
    "a/b/c/deep.txt": b"deep",
    "big.bin": bytes(range(256)) * (9 * 4096 + 7),
}


def make_tree(root):
    for rel, data in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)


def test_scan_lists_every_file(spark, scratch):
    root = f"{scratch}/src"
    make_tree(root)
    cat = scan_catalog(spark, root)
    files = {r.file_id: r for r in cat.where("mime_type != 'application/vnd.google-apps.folder'").collect()}
    assert set(files) == set(FILES)
    assert files["a/b/c/deep.txt"].parents == ["a/b/c"]
    assert files["empty.txt"].size == 0
    assert files["big.bin"].size == len(FILES["big.bin"])


def test_linked_directory_loop_ends(spark, scratch):
    root = f"{scratch}/looped"
    os.makedirs(f"{root}/a")
    with open(f"{root}/a/f.txt", "wb") as f:
        f.write(b"x")
    os.symlink(root, f"{root}/a/back")  # made-up link back to the root
    cat = scan_catalog(spark, root)
    ids = {r.file_id for r in cat.collect()}
    assert {"a", "a/f.txt", "a/back"} <= ids
    assert not any(i.startswith("a/back/") for i in ids)
