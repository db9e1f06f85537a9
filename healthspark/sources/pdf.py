"""PDF report decoder that runs ``pdfplumber`` on the executors."""

import importlib.util
import io
import sys

from pyspark import cloudpickle

from healthspark.errors import MissingDecoderError
from healthspark.sources.reports import Decoder, python_decoder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_pdf_decoder() -> Decoder:
    """Return the PDF decoder. Requires ``pdfplumber`` on the driver and every executor."""
    if importlib.util.find_spec("pdfplumber") is None:
        raise MissingDecoderError(
            "reading PDF reports needs pdfplumber on every machine: install healthspark[pdf], "
            "or choose the text decoder (--reports text) if the files hold extracted text"
        )
    return python_decoder(pdfplumber_pages)


def pdfplumber_pages(content: bytes) -> list[str | None]:
    with importlib.import_module("pdfplumber").open(io.BytesIO(content)) as document:
        return [page.extract_text() for page in document.pages]
