"""Networks stored in files, as tasks load them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from terrapix.sources.filesystem import open_filesystem


def read_network(path: str) -> tuple[str, bytes]:
    """The name and content of a network file on any storage that the session uses."""
    filesystem, name = open_filesystem(path)
    with filesystem.open_input_stream(name, compression=None) as file:
        return name, file.read()


def load_network(name: str, content: bytes) -> Callable[[np.ndarray], dict[str, np.ndarray]]:
    """A function from images (n, height, width, channels; 0 to 1) to named outputs with one entry for each image.

    An ``.onnx`` file runs as it is. Any other file is Python source that
    defines this function as ``predict``; only use files that you trust.
    """
    if name.endswith(".onnx"):
        import onnxruntime

        session = onnxruntime.InferenceSession(content)
        taken, outputs = session.get_inputs()[0].name, [output.name for output in session.get_outputs()]
        return lambda images: dict(zip(outputs, session.run(outputs, {taken: images})))
    module: dict = {}
    exec(compile(content, name, "exec"), module)
    return module["predict"]
