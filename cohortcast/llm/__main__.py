from cohortcast.cli import main
from cohortcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
