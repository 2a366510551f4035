"""CLI entry point for the corpus jobs: ``python -m millrace.llm JOB DATA_DIR``."""

from millrace import cli, llm

if __name__ == "__main__":
    raise SystemExit(cli.main(jobs=cli.find_jobs([llm])))
