import pytest

from kithspark.llm import corpus, exchange
