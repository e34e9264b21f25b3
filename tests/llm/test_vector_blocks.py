import numpy as np
import pytest

from shopworks.llm import vector_search


@pytest.mark.parametrize("most, size", [(64, 1), (-300, 2), (70_000, 4), (2.0**40, 8)])
def test_blocks_take_no_more_bytes_than_their_numbers_need(most, size):
    matrix = np.array([[0.0, most, -1.0], [5.0, -7.0, 1.0]])
    packed = vector_search._packed(matrix)
    assert len(packed) == size * matrix.size
    ids, vectors = vector_search._unpacked(np.array([3, 9], "<i8").tobytes(), packed, 3)
    assert ids.tolist() == [3, 9] and (vectors == matrix).all()
