"""Hash function that maps a user id to a bitmap position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hash multiplier and the default bit width of a bitmap position.
HASH_SEED = 61
BITMAP_BITS = 29

_MAX_ID_DIGITS = len(str(2**63))
_MAX_BITMAP_BITS = 48


def bitmap_position(
    user_id_col: str, bits: int = BITMAP_BITS, seed: int = HASH_SEED
) -> Column:
    """Compute the polynomial hash ``h = h * seed + character`` of an id's decimal string, modulo ``2**bits``.

    The hash is linear, so it equals the hash of a zero-filled string of the same length plus each digit times its
    positional weight. This form avoids a per-character loop and cannot overflow.
    """
    if not 1 <= bits <= _MAX_BITMAP_BITS:
        raise ValueError(f"bits must lie between 1 and {_MAX_BITMAP_BITS}, not {bits}")
    modulus = 2**bits
    weights = [pow(seed, i, modulus) for i in range(_MAX_ID_DIGITS + 1)]

    def build_base_hashes(first_char: str) -> str:
        """Build a SQL array of the hashes of ``first_char`` followed by zeros, indexed by the number of zeros."""
        hashes = (
            ord(first_char) * weight + ord("0") * sum(weights[:i])
            for i, weight in enumerate(weights)
        )
        return f"array({', '.join(f'{h % modulus}L' for h in hashes)})"

    id_sql = f"`{user_id_col}`"
    base_hash = f"get(if({id_sql} < 0, {build_base_hashes('-')}, {build_base_hashes('0')}), octet_length(string({id_sql})) - 1)"
    weighted_sum = " + ".join(
        f"({id_sql} DIV {10**i}L) % 10 * {weights[i]}L" for i in range(_MAX_ID_DIGITS)
    )
    return F.expr(f"({base_hash} + abs({weighted_sum})) % {modulus}L")
