"""The command line. Spark's own settings, such as ``spark.checkpoint.dir``, come from ``spark-submit``."""

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.pixels import ImageSpec
from basketloom.functions.tokens import Vocabulary
from basketloom.jobs.backfill import backfill_years
from basketloom.jobs.similarity_report import run_similarity_job
from basketloom.jobs.stores import MatchStore
from basketloom.jobs.training_data import (
    collate_saved_datasets,
    prepare_photos,
    read_examples,
)
from basketloom.operators.baskets.lines import audit_files, prepare_lines
from basketloom.operators.similarity.measures import Jaccard
from basketloom.operators.similarity.sets import collect_sets
from basketloom.operators.training.chat import COMPACT_TEMPLATE, STANDARD_TEMPLATE
from basketloom.operators.training.collation import CollationConfig
from basketloom.sources.purchases import read_raw_lines, read_transactions

_TEMPLATES = {"standard": STANDARD_TEMPLATE, "compact": COMPACT_TEMPLATE}


def _parse_threshold(text: str) -> float:
    try:
        return Jaccard(float(text)).threshold
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_split_folder(text: str) -> tuple[str, str]:
    split, _, folder = text.partition("=")
    if not split or not folder:
        raise argparse.ArgumentTypeError(f"expected NAME=FOLDER, got {text!r}")
    return split, folder


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"basketloom.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"no query {name!r}; expected one like joins.similarity_join"
        ) from error


def _load_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return prepare_lines(read_transactions(spark, args.input), args.on_invalid)


def _run_similarity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the sorted report of similar baskets from different years."""
    run_similarity_job(spark, args.input, args.output, args.threshold, args.on_invalid)


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new purchase files into a store of baskets and their matches."""
    MatchStore(spark, args.output, args.threshold).merge(_load_lines(spark, args))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the matches of a whole history year by year. Run it again to resume."""
    backfill_years(collect_sets(_load_lines(spark, args)), args.output, args.threshold)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a ready-made query as Parquet."""
    args.query(spark, args.data_dir).write.parquet(args.output)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the blank, misshapen and invalid lines of each purchase file, as CSV."""
    audit_files(read_raw_lines(spark, args.input)).orderBy("file_name").write.csv(
        args.output, header=True
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load saved datasets into one Parquet table of examples."""
    read_examples(spark, dict(args.split), args.output, args.only)


def _run_photos(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scale a folder tree of photographs to RGB squares, as one Parquet table."""
    prepare_photos(spark, args.input, args.output, args.size)


def _run_collate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn saved datasets into sharded, padded and labelled batches."""
    special_ids = {"image_id": args.image_id, "pad_id": args.pad_id}
    config = CollationConfig(
        (
            Vocabulary.from_file(args.vocabulary, **special_ids)
            if args.vocabulary
            else Vocabulary.installed(**special_ids)
        ),
        _TEMPLATES[args.template],
        ImageSpec(args.image_size, tuple(args.mean), tuple(args.std), args.resample),
        num_shards=args.shards,
        batch_size=args.batch_size,
        accumulation=args.accumulation,
        seed=args.seed,
        epoch=args.epoch,
    )
    collate_saved_datasets(spark, dict(args.split), args.output, config, args.only)


def _add_collation_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--shards",
        type=int,
        default=CollationConfig.num_shards,
        help="the number of training workers",
    )
    parser.add_argument("--batch-size", type=int, default=CollationConfig.batch_size)
    parser.add_argument(
        "--accumulation",
        type=int,
        default=CollationConfig.accumulation,
        help="batches per step",
    )
    parser.add_argument("--seed", type=int, default=CollationConfig.seed)
    parser.add_argument("--epoch", type=int, default=CollationConfig.epoch)
    parser.add_argument("--template", choices=_TEMPLATES, default="standard")
    parser.add_argument(
        "--vocabulary",
        help="a SentencePiece model file (default: piece_bpe_32k in $TOKENIZER_DIR)",
    )
    parser.add_argument(
        "--image-id",
        type=int,
        help="the model's id for <image> (default: the first free one)",
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        help="the model's id for <pad> (default: the second free one)",
    )
    parser.add_argument("--image-size", type=int, default=ImageSpec.size)
    parser.add_argument(
        "--mean", type=float, nargs=3, default=ImageSpec.mean, metavar=("R", "G", "B")
    )
    parser.add_argument(
        "--std", type=float, nargs=3, default=ImageSpec.std, metavar=("R", "G", "B")
    )
    parser.add_argument(
        "--resample", choices=("nearest", "bicubic"), default=ImageSpec.resample
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    input_help = "a purchase CSV file, or a folder of them"
    output_help = "a folder that does not exist yet"

    def add_command(
        name: str, handler: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--scratch",
            help="a shared folder, for when spark.checkpoint.dir is not set",
        )
        for arg_name, help_text in path_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    for join_parser in (
        add_command(
            "similarity", _run_similarity, input=input_help, output=output_help
        ),
        add_command(
            "update-matches",
            _run_update,
            input=input_help,
            output="the store, which the first run makes",
        ),
        add_command(
            "backfill",
            _run_backfill,
            input=input_help,
            output="a new folder, or that of a stopped run",
        ),
    ):
        join_parser.add_argument(
            "threshold",
            type=_parse_threshold,
            help="the least Jaccard similarity, in (0, 1]",
        )
        join_parser.add_argument(
            "--drop-invalid",
            dest="on_invalid",
            action="store_const",
            const="drop",
            default="error",
            help="skip lines with a bad id or date instead of stopping",
        )
    add_command("audit", _run_audit, input=input_help, output=output_help)

    collate_parser = add_command("collate", _run_collate, output=output_help)
    for dataset_parser in (
        collate_parser,
        add_command("import-examples", _run_import, output=output_help),
    ):
        dataset_parser.add_argument(
            "--split",
            type=_parse_split_folder,
            action="append",
            required=True,
            metavar="NAME=FOLDER",
        )
        dataset_parser.add_argument(
            "--only",
            default="*",
            metavar="PATTERN",
            help="skip, and report, files with other names",
        )
    _add_collation_options(collate_parser)
    photos_parser = add_command(
        "prepare-photos",
        _run_photos,
        input="a folder tree of pictures",
        output=output_help,
    )
    photos_parser.add_argument(
        "--size", type=int, default=336, help="the edge of the squares in pixels"
    )

    query_parser = add_command(
        "query", _run_query, data_dir="a folder of Parquet tables", output=output_help
    )
    query_parser.add_argument(
        "query", type=_resolve_query, help="a module and function of basketloom.plans"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("basketloom").getOrCreate()
    if args.scratch:
        spark.sparkContext.setCheckpointDir(args.scratch)
    args.run(spark, args)
