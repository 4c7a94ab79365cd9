from txnrisk.cli import main
from txnrisk.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
