"""A minimal element tree built with ``html.parser``, used as a reference for extractor tests."""

from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in attributes}
        self.children = []

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def every(self, tag, predicate=lambda element: True):
        return [
            e
            for e in self.walk()
            if isinstance(e, Element) and e.tag == tag and predicate(e)
        ]

    def first(self, tag, predicate=lambda element: True):
        return next(iter(self.every(tag, predicate)), None)

    def text(self):
        return "".join(node for node in self.walk() if isinstance(node, str))

    def nodes(self):
        return [
            node.strip()
            for node in self.walk()
            if isinstance(node, str) and node.strip()
        ]

    def only_text(self):
        if len(self.children) != 1:
            return ""
        (child,) = self.children
        return child if isinstance(child, str) else child.only_text()


def has_class(class_name):
    return lambda element: class_name in element.attributes.get("class", "").split()


def has(name, value):
    return lambda element: element.attributes.get(name) == value


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element(None)]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        self.path[-1].children.append(element := Element(tag, attrs))
        if tag not in VOID_TAGS:
            self.path.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.in_text = False
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_comment(self, data):
        self.in_text = False
        self.path[-1].children.append(Element(None))

    handle_decl = handle_comment

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag not in ("script", "style"):
            parent.children.append(
                (parent.children.pop() if self.in_text else "") + data
            )
            self.in_text = True


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]
