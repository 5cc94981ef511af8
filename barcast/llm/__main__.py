from barcast.cli import main
from barcast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
