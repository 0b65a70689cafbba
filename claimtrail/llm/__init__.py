"""Operators that turn a raw text corpus into training data for language models.

| Module | Operator |
| --- | --- |
| `style_tree` | Main content extraction from web pages, using a style tree per site |
| `quality` | A quality classifier trained on weak labels |
| `near_dedup` | Near-duplicate document detection with ProbMinHash |
| `embedding_dedup` | Near-duplicate vector detection with cross-polytope LSH |
| `substring_dedup` | Word-level substring deduplication, using an FM-index per shard |
| `suffix_dedup` | Byte-level substring deduplication, using a suffix array per shard |
| `top_k` | Exact inner-product search over vectors bucketed by norm |
| `chat` | Rendering of logged conversations, excluding their earlier snapshots |
| `mixing` | Block-wise mixing of sources to target weights |
| `packing` | Best-fit sequence packing with certified bounds |
| `token_counts` | Token counting, with merges vectorized across all pre-tokens in a batch |
| `fill_in_middle` | Fill-in-the-middle (FIM) transformation, splitting texts with one repeated capture group |
| `conversation_repair` | Minimum-cost edits that repair malformed conversations, as sorted streams |

`queries` applies each operator to the tables in a directory. Nothing else in the library depends on this package.
"""
