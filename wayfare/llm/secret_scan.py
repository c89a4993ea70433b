"""Finds secrets in texts: known formats, and strings that look new to a compressor.

Assigned passwords and tokens, access keys and long hex strings follow exact
formats. Other candidates are long strings after a sensitive word. Each is
judged by novelty: the bytes that zstandard needs for it on top of the text
around it, primed with a dictionary of common identifiers. Names are split into
their words first; they compress well after such a dictionary, random keys don't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.inputs import read_text_table
from wayfare.llm.spans import count_of_kind, listed
from wayfare.llm.words import text_chunks

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(
    r"(?ai:credential|authorization|bearer|private|signature|passphrase|pwd|key)[A-Za-z_]{0,16}[\"']?[\x20:=]{1,4}[\"']?(?:Bearer )?([A-Za-z0-9+/_=-]{16,})"
)
#: Least compressed bytes for each character of a secret. Nearly all random keys need more, names of common words less.
NOVELTY = 0.65
LEAD_IN_CHARS = 1500
_WORD_EDGE = re.compile("(?<=[a-z])(?=[A-Z])|[_/-]+")
CONTEXT_CHARS = 300

# Common words of code and configuration, which prime the compressor.
IDENTIFIERS = """
access accessor account accumulator activation active address alert algorithm allow allowed already analysis analyze
ansi application apply approx args argument arguments array arrow artifact assert async attention attn attr attribute
authorization auto available average await axes axis base basic batch batched batches bayes beam bearer before bert
bias bigint binary binding block bool boolean bounds broadcast buffer build builder builtin bytes cache cached calib
calibration call callback cannot case cast categorical certificate cflags change channel character characters check
checkpoint child chunk class classification classifier clause clear client clustering code codecs cogrouped collect
cols column columns command common compare compatible compressed compression compute concat concentration conf config
configuration configure connect connection const constant container content context controller controlnet conversion
convert converter copy core correlation count create credential cross cuda current curses custom data database
dataframe dataset date datetime debug decimal decision decl decoder default defined delete deps depth description
descriptor deserializer details device dict diff different diffusion directory disable disclaimer dispatch distance
distributed distribution document double driver drop dtype dump dynamic eager element email embed embedding embeddings
empty enable enabled encoder encoding endpoint engine entry environment equal error errors estimator eval evaluator
event example exception exclude execute execution executor existing exists expected expiry exponential export
expression extended extension extensions external extra extract failure fallback false fast feature features fetch
field fields file filename files filter find first fixed float force foreach forest format formatter forward found
fraction frame from full func function functions fuse fusion gather gaussian gelu gemm generalized generate generator
generic getter global gradient graph group groupby grouped grouping groups grpc hadoop handle handler handlers hash
have head header heads helper hidden host hpnd hypothesis identifier ignore image implementation implemented implicit
import include index indexer indices infer inference info init initial initializer initializers inline input inputs
instance instrumented integer interface internal interrupt interval invalid isotonic issuer item iter iteration
iterator java join json jump keep kernel keys kinesis kolmogorov label labels large last latency layer layernorm
ldflags left legacy length level library license like line linear linux list listener load loader local location login
logistic logits long longformer lora lower major make manager mapping mask match matched matches matmul matrix mean
means measure memory merge merged message metadata method methods metric metrics minimum mismatch missing mixed
mixture mode model models module moving multi multiclass naive name named names namespace network next node nodes none
norm normalization normalized null number numeric numpy object offset offsets only onnx onnxruntime operation operator
optimization optimize optimized option options order origin original other outer output outputs overrides overwrite
package packages packed padding page pair pandas param parameter parameters params parent parquet parse partition
partitioning partitions passphrase password past path paths pattern payload permission pickle pipeline plan platform
plot plugin point port position positive posix power precision prediction prefix prepare present print private process
processing processor product production products profile profiler progress project prompt properties property proto
protobuf protocol provider providers pthread public pylock pytest python pytorch quant quantile quantization quantize
quantized query random range rank rate ratio read reader recommend record records reduce reference region register
registration registry regression regressor relation relative release remote remove repl replace repository request
require required requirement reshape residual resource resources response result results return right role rotary
route rows runner runtime same sample save scalar scale scaler schema scol script search second seconds secret section
segment select selector self sequence serializer series server service session setting shape shapes shared short
should signature simple single size sketch skip smirnov socket sort source sources spec special specific split squared
stable staging standard start started stat state stateful states static statistics status stop storage store strategy
stream streaming string struct structured style subgraph subject subset suffix summary support supported symbolic
symmetric system table target task temp template tensor tensorrt tensors termination test text thread threshold time
timeout timer times timestamp title token tokens topic torch total trace traceback train training transform
transformer transpose tree true tuple type typed types udtf unary undefined unicode unix unknown unresolved
unsupported unused update upload usage user username users utils uuid valid validate validation validator value values
variable variance variant vector vendor verify version view visit warning watermark weight weights whisper whitespace
window with without word wordcount words worker wrap wrapped wrapper write writer zero
"""


def _novelty(compressor, context: str, found: str) -> float:
    # The words of an identifier, as the dictionary has them. The lead-in is long enough for the compressor not to store its input as it is.
    words = " " + _WORD_EDGE.sub(" ", found).lower()
    context = IDENTIFIERS[:LEAD_IN_CHARS] + context
    size = len(compressor.compress((context + words).encode())) - len(compressor.compress(context.encode()))
    return size / len(found)


def secret_spans(text: str, compressor) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret, by start; kind is a position in ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(spans)
    for m in CANDIDATE.finditer(text):
        start, end = m.span(1)
        if any(s < end and start < e for s, _, e in known):
            continue
        if _novelty(compressor, text[max(0, start - CONTEXT_CHARS):start], m[1]) >= NOVELTY:
            spans.append((start, 3, end))
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primer)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    for batch in text_chunks(batches):
        found = [secret_spans(t or "", compressor) for t in batch.column("text").to_pylist()]
        rows = [[{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])


def secrets_in(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id and spans, an array of (start, kind, end) in code points.

    A null or empty text has none; rows with null or repeated ids each get a
    row; an empty table gives an empty result.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, "doc_id bigint, spans array<struct<start:bigint,kind:int,end:bigint>>")


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document of ``data_dir``."""
    base = F.filter("spans", lambda s: s.kind < 3)
    counts = [count_of_kind("spans", i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    found = secrets_in(read_text_table(spark, data_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed("spans", KINDS).alias("spans"))
