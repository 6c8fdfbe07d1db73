"""Objects lie at their own keys, whole, with their metadata. All files and the object service are made up."""

import hashlib
import io
import os

import pytest
from skiff.sources.keyed import ClientObjectStore, PathObjectStore, heads


def test_keys_that_are_no_files(scratch):
    store = PathObjectStore(scratch)
    for key in ("", "/a", "a/", "a//b", "./a", "a/../b", "a\0", ".incoming/a"):
        with pytest.raises(ValueError):
            store.put(key, b"x", {})
    store.put("a/b", b"1", {})
    for key in ("a", "a/b/c", "y" * 256):
        with pytest.raises(OSError):
            store.put(key, b"x", {})
    assert store.get("a") is None and store.head("a/b/c") is None and store.get("a/b") == b"1"
    assert not os.listdir(f"{scratch}/.incoming")
    with pytest.raises(ValueError):
        store.put("c", b"x", {}, server_side_encryption="aws:kms")


class Refused(Exception):
    def __init__(self, code):
        super().__init__(code)
        self.response = {"Error": {"Code": code}}


class Service:
    """A made-up object service in memory, with the calls that the store uses."""

    def __init__(self):
        self.objects, self.parts, self.calls = {}, {}, []

    def put_object(self, Bucket, Key, Body, **options):
        if Key.startswith("locked"):
            raise Refused("AccessDenied")
        self.calls.append(options)
        self.objects[Key] = (bytes(Body), options)
        return {"ETag": '"' + hashlib.md5(Body).hexdigest() + '"'}

    def create_multipart_upload(self, Bucket, Key, **options):
        self.parts = {}
        self.options = options
        return {"UploadId": "u"}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        if b"bad" in Body:
            raise Refused("SlowDown")
        self.parts[PartNumber] = bytes(Body)
        return {"ETag": str(PartNumber)}

    def complete_multipart_upload(self, Bucket, Key, UploadId, MultipartUpload):
        self.objects[Key] = (b"".join(self.parts[p["PartNumber"]] for p in MultipartUpload["Parts"]), self.options)
        return {"ETag": f'"x-{len(self.parts)}"'}

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        self.parts = None

    def head_object(self, Bucket, Key):
        if Key.startswith("locked"):
            raise Refused("403")
        if Key not in self.objects:
            raise Refused("404")
        data, options = self.objects[Key]
        return {"ContentLength": len(data), "ETag": "e", "Metadata": options["Metadata"]}

    def get_object(self, Bucket, Key):
        self.head_object(Bucket, Key)
        return {"Body": io.BytesIO(self.objects[Key][0])}


def _stocked():
    service = Service()
    service.put_object("b", "k/1", b"one", Metadata={"file_id": "f"})
    service.put_object("b", "out/same.txt", b"older", Metadata={})
    return service


def test_object_service(spark):
    service = Service()
    store = ClientObjectStore("b", lambda: service, part_size=4)
    assert store.put("a//b", b"1234", {"m": "1"}) == '"' + hashlib.md5(b"1234").hexdigest() + '"'
    assert store.put("big", b"123456789", {"m": "2"}, server_side_encryption="aws:kms", kms_key_id="k") == '"x-3"'
    assert service.calls == [{"Metadata": {"m": "1"}}]  # no encryption options unless they are set
    assert service.objects["big"] == (b"123456789", {"Metadata": {"m": "2"}, "ServerSideEncryption": "aws:kms", "SSEKMSKeyId": "k"})
    with pytest.raises(Refused):
        store.put("torn", b"1234bad", {})
    assert store.get("torn") is None and service.parts is None
    assert store.get("big") == b"123456789" and store.head("a//b")["metadata"] == {"m": "1"}
    assert store.head("other") is None
    with pytest.raises(Refused):  # only "not found" means absent
        store.head("locked")
    remote = ClientObjectStore("b", _stocked)
    keys = spark.createDataFrame([("k/1",), ("k/2",)], "key string")
    assert [tuple(r) for r in heads(keys, remote).collect()] == [("k/1", 3, "e", {"file_id": "f"})]
