from tests.conftest import sf01, spark  # the session and tables of the other tests
