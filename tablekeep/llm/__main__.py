from tablekeep.cli import main
from tablekeep.jobs import discover_jobs
from tablekeep.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
