"""Command-line entry point for the corpus jobs: ``python -m halfstar.llm JOB FOLDER``."""

from halfstar import cli
from halfstar.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.document_quality,
    jobs.document_languages,
    jobs.text_likelihoods,
    jobs.near_duplicates,
    jobs.personal_data,
    jobs.url_verdicts,
    jobs.source_mix,
    jobs.pack_documents,
    jobs.dataset_manifest,
    jobs.whitened_embeddings,
    jobs.nearest_embeddings,
    jobs.top_inner_products,
)
OPTIONS = {
    "tokenizer_dir": {"help": "folder of the tokenizer file; by default TOKENIZER_DIR"},
    "components": {
        "type": int,
        "help": "most dimensions that a whitened embedding keeps",
    },
    "out_dir": cli.OPTIONS["out_dir"],
}
PARSER = cli.build_parser(
    "halfstar.llm", "Training data from a crawled corpus.", JOBS, OPTIONS
)

if __name__ == "__main__":
    cli.main(parser=PARSER)
