import os
import sys

sys.path.insert(0, os.path.dirname(__file__))

from corpora import no_docs, odd_docs, odd_rows
